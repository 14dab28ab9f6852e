"""Pseudonyms for personal numbers, dates, addresses and keys that keep their format.

Each value found is turned into a row of symbols (digits, letters, address bytes, days),
and a keyed Feistel network permutes the row within the same format: two halves shift
each other's symbols by amounts drawn from a keyed digest.  A permutation gives equal
values equal pseudonyms and different values different ones, so records stay linked
across documents, while only the holder of the key can relate them to the originals.

Card numbers that pass their check get a pseudonym that passes it too; dates stay dates
and network addresses stay addresses.  A date's pseudonym keeps the order of year, month and
day; where day and month cannot be told apart, it can be read both ways too.  Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "DATE'1900-01-01'"
YEARS, DAYS = 200, 365
#: Letters beyond ASCII are permuted among so many neighbours.
NEIGHBOURS = 32

#: What counts as a private value, tried in this order at every place.
PATTERNS = {
    # The longest names and domains that mail allows; without bounds one text could exhaust the matcher's stack.
    "email address": (r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]{1,64}+"
                      r"@(?:[\p{L}\p{M}\p{N}-]{1,63}\.){1,126}\p{L}{2,63}"),
    "secret key in hexadecimal": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "access key": r"(?<![0-9A-Za-z])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    "telephone number in pairs": r"\+\d{1,3}[ .-]?(?:\(0\))?[ .-]?\d(?:[ .-]\d{2}){4}(?!\d)",
    "telephone number": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "date": r"(?<![\d-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}-\d{1,2}-\d{4})(?![\d-])",
    "date with slashes": r"(?<![\d/])(?:\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/(?:\d{4}|\d{2}))(?![\d/])",
    "date with dots": r"(?<!\d)(?<!\d\.)(?:\d{4}\.\d{1,2}\.\d{1,2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{2}\.\d{2}\.\d{2})(?!\.?\d)",
    "network address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "social security number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card or account number": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "telephone number with area code": (r"\((?:0\d{1,4}|\d{3})\)(?:[ ./-]{0,3}\d){6,8}(?!\d)"
                                        r"|(?<!\d)\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)"),
    # Not the decimals of a number, nor a book number.
    "telephone number with leading zero": r"(?<!\d)(?<!\d[.,])0(?<!ISBN.{0,5}0)[1-9](?:[ ./-]?\d){7,9}(?!\d)",
}

_KIND = r"""CASE WHEN v LIKE '%@%' THEN 'email'
    WHEN v RLIKE '^([0-9a-f]{32,64}|[0-9A-F]{32,64})$' THEN 'hex'
    WHEN v RLIKE '^(AKIA|ASIA)' THEN 'key'
    WHEN v LIKE '+%' THEN 'phone'
    WHEN v RLIKE '^[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}$' THEN
        CASE WHEN {days} BETWEEN 0 AND {last} THEN 'date' ELSE 'none' END
    WHEN v RLIKE '^[0-9]{1,2}[./-][0-9]{1,2}[./-]([0-9]{2}|[0-9]{4})$' THEN {late}
    WHEN v RLIKE '^\\d+[.]\\d+[.]\\d+[.]\\d+$' THEN
        CASE WHEN forall(split(v, '[.]'), o -> int(o) < 256) THEN 'address' ELSE 'none' END
    WHEN length(regexp_replace(v, '[^0-9]', '')) > 12 AND luhn_check(regexp_replace(v, '[ -]', '')) THEN 'card'
    ELSE 'number' END"""
_SYMBOL = r"[\\p{L}\\p{N}]"
_BASE = "CASE WHEN c <= '9' THEN 48 WHEN c <= 'Z' THEN 65 ELSE 97 END"


def _days(date: str) -> str:
    """The SQL for the days from the first day to a date that begins with its year."""
    return f"datediff(try_to_timestamp(translate({date}, '/.', '--'), 'yyyy-M-d'), {FIRST_DAY})"


class _LateYear:
    """SQL for a date that ends with its year, of four digits or two (1950 to 2049).

    If both other numbers may be months, they and the year are permuted as they stand.  Else the
    date is one of the days after the 12th, which are numbered from 0 and permuted among themselves.
    """

    def __init__(self, date: str):
        one, two, self.year = (f"split({date}, '[./-]')[{i}]" for i in range(3))
        self.one, self.two, self.long = f"int({one})", f"int({two})", f"length({self.year}) = 4"
        self.padded = f"length({one}) = 2 AND length({two}) = 2"
        self.mark = f"regexp_extract({date}, '[./-]', 0)"
        self.first = f"IF({self.long}, {FIRST_DAY}, DATE'1950-01-01')"
        # 177 x 250 days after a 12th from 1900 to 13 January 2100, and 177 x 125 in the hundred years from 1950.
        self.width = f"IF({self.long}, 250, 125)"
        year = f"(int({self.year}) + CASE WHEN {self.long} THEN 0 WHEN {self.year} < '50' THEN 2000 ELSE 1900 END)"
        month = f"least({self.one}, {self.two})"
        day = f"try_to_timestamp(concat_ws('-', {year}, {month}, greatest({self.one}, {self.two})), 'yyyy-M-d')"
        self.number = f"(datediff({day}, {self.first}) - 12 * (12 * ({year} - year({self.first})) + {month}))"

    def kind(self) -> str:
        return (f"CASE WHEN {self.one} BETWEEN 1 AND 12 AND {self.two} BETWEEN 1 AND 12 THEN "
                f"IF({self.long} AND {self.year} NOT BETWEEN '1900' AND '2099', 'none', 'months') "
                f"WHEN greatest({self.one}, {self.two}) > 12 AND {self.number} BETWEEN 0 AND 177 * {self.width} - 1 THEN 'days' ELSE 'none' END")

    def _written(self, one: str, two: str, year: str) -> str:
        one, two = (f"IF({self.padded}, lpad({n}, 2, '0'), string({n}))" for n in (one, two))
        return f"concat_ws({self.mark}, {one}, {two}, {year})"

    def months(self, p: str) -> str:
        """The date for permuted months and year."""
        return self._written(f"({p}[0] + 1)", f"({p}[1] + 1)", f"IF({self.long}, string(1900 + {p}[2]), lpad({p}[2], 2, '0'))")

    def days(self, p: str) -> str:
        """The date for the permuted number of a day after the 12th."""
        # A month has 18.4369 such days on average, so the division misses the month by one at most.
        month = (f"filter(sequence(int(n / 18.4369) + 1, int(n / 18.4369) - 1, -1), "
                 f"m -> datediff(add_months({self.first}, m), {self.first}) - 12 * m <= n)[0]")
        date = f"transform(array({p}[0] * {self.width} + {p}[1]), n -> date_add({self.first}, n + 12 * ({month} + 1)))"
        day_first = f"{self.one} > 12"
        new = self._written(f"IF({day_first}, day(d), month(d))", f"IF({day_first}, month(d), day(d))", f"right(string(year(d)), length({self.year}))")
        return f"transform({date}, d -> {new})[0]"


@cache
def _letter_runs() -> tuple[str, str, str]:
    """SQL arrays on the unbroken runs of letters and digits beyond ASCII.

    They hold each run's first code point, its place in the row of all these letters, and the
    difference of the two.
    """
    starts, places, count, before = [], [], 0, False
    for code in range(128, 0x110000):
        letter = unicodedata.category(chr(code))[0] in "LN"
        if letter and not before:
            starts.append(code)
            places.append(count)
        count, before = count + letter, letter
    gaps = [start - place for start, place in zip(starts, places)]
    return tuple(f"array({','.join(map(str, values))})" for values in (starts, places, gaps))


def _place_of(letter: str) -> str:
    """The SQL for a letter's place in the row of all letters beyond ASCII."""
    starts, _, gaps = _letter_runs()
    return f"(ascii({letter}) - element_at({gaps}, size(filter({starts}, start -> start <= ascii({letter})))))"


def _letter_at(place: str) -> str:
    """The SQL for the letter at a place in that row."""
    _, places, gaps = _letter_runs()
    code = f"place + element_at({gaps}, size(filter({places}, start -> start <= place)))"
    return f"transform(array({place}), place -> decode(unhex(lpad(hex({code}), 8, '0')), 'UTF-32'))[0]"


def _steps(matches: str, key: str) -> str:
    """The SQL that maps an array of private values to an array of pseudonyms."""
    kind = _KIND.replace("{days}", _days("v")).replace("{last}", str(YEARS * DAYS - 1)).replace("{late}", _LateYear("v").kind())
    found = f"transform({matches}, v -> named_struct('v', v, 'kind', {kind}))"
    # The part of each value that is permuted, and what stays before and after it.
    parts = f"""transform({found}, x -> named_struct('kind', x.kind,
        'head', CASE x.kind WHEN 'phone' THEN regexp_extract(x.v, '^\\\\+\\\\d{{1,3}}', 0) WHEN 'key' THEN left(x.v, 4) ELSE '' END,
        'body', CASE x.kind WHEN 'phone' THEN regexp_replace(x.v, '^\\\\+\\\\d{{1,3}}', '') WHEN 'key' THEN substr(x.v, 5)
            WHEN 'email' THEN regexp_extract(x.v, '^(.*)@', 1) WHEN 'card' THEN left(x.v, length(x.v) - 1) ELSE x.v END,
        'tail', CASE x.kind WHEN 'email' THEN regexp_extract(x.v, '@.*$', 0) ELSE '' END))"""
    days, late, new_late = _days("x.body"), _LateYear("x.body"), _LateYear("x.x.body")
    symbols = f"""transform({parts}, x -> named_struct('x', x,
        'values', CASE x.kind WHEN 'date' THEN array(int({days} div {DAYS}), int({days} % {DAYS}))
            WHEN 'months' THEN array({late.one} - 1, {late.two} - 1, int({late.year}) - IF({late.long}, 1900, 0))
            WHEN 'days' THEN array(int({late.number} div {late.width}), int({late.number} % {late.width}))
            WHEN 'address' THEN transform(split(x.body, '[.]'), o -> int(o))
            ELSE transform(regexp_extract_all(x.body, '{_SYMBOL}', 0),
                c -> CASE WHEN c > '~' THEN {_place_of('c')} % {NEIGHBOURS} ELSE ascii(c) - {_BASE} END) END,
        'sizes', CASE x.kind WHEN 'date' THEN array({YEARS}, {DAYS}) WHEN 'address' THEN array_repeat(256, 4)
            WHEN 'months' THEN array(12, 12, IF({late.long}, 200, 100)) WHEN 'days' THEN array(177, {late.width})
            ELSE transform(regexp_extract_all(x.body, '{_SYMBOL}', 0),
                c -> CASE WHEN c <= '9' THEN 10 WHEN x.kind = 'hex' THEN 6 WHEN c > '~' THEN {NEIGHBOURS} ELSE 26 END) END))"""
    shifted = f"""zip_with(s.a, s.m, (value, size) -> named_struct('value', value, 'size', size))"""
    shift = (f"transform({shifted}, (y, i) -> int(pmod(y.value + int(conv(substr(sha2(concat_ws(':', {key}, r, i div 15, "
             f"array_join(s.b, ',')), 256), 1 + 4 * (i % 15), 4), 16, 10)), y.size)))")
    half = "size(x.values) div 2"
    permuted = f"""transform({symbols}, x -> named_struct('x', x.x, 'p', aggregate(sequence(1, {ROUNDS}),
        named_struct('a', slice(x.values, 1, {half}), 'm', slice(x.sizes, 1, {half}),
            'b', slice(x.values, 1 + {half}, size(x.values)), 'n', slice(x.sizes, 1 + {half}, size(x.sizes))),
        (s, r) -> named_struct('a', s.b, 'm', s.n, 'b', {shift}, 'n', s.m), s -> concat(s.a, s.b))))"""
    place = f"size(regexp_extract_all(left(x.x.body, i + 1), '{_SYMBOL}', 0)) - 1"
    written = f"""transform({permuted}, x -> named_struct('x', x.x, 'new', CASE x.x.kind
        WHEN 'date' THEN replace(date_format(date_add({FIRST_DAY}, x.p[0] * {DAYS} + x.p[1]),
            IF(x.x.body RLIKE '[./-][0-9]{{2}}[./-][0-9]{{2}}$', 'yyyy-MM-dd', 'yyyy-M-d')), '-', {new_late.mark})
        WHEN 'months' THEN {new_late.months('x.p')} WHEN 'days' THEN {new_late.days('x.p')}
        WHEN 'address' THEN array_join(x.p, '.') WHEN 'none' THEN x.x.body
        ELSE array_join(transform(split(x.x.body, ''), (c, i) ->
            CASE WHEN c > '~' AND c RLIKE '^{_SYMBOL}$' THEN {_letter_at(f"{_place_of('c')} div {NEIGHBOURS} * {NEIGHBOURS} + x.p[{place}]")}
                WHEN c RLIKE '^{_SYMBOL}$' THEN chr({_BASE} + x.p[{place}]) ELSE c END), '') END))"""
    check = "filter(sequence(0, 9), d -> luhn_check(concat(regexp_replace(x.new, '[ -]', ''), d)))[0]"
    return (f"transform({written}, x -> concat(x.x.head, x.new, "
            f"CASE x.x.kind WHEN 'card' THEN string({check}) ELSE x.x.tail END))")


def pseudonymize(text: str, secret: str) -> Column:
    """The text column ``text`` with every private value replaced by its pseudonym.

    ``secret`` names the column that keys the permutation.  A null text stays null.  Dates outside
    1900 to 2099 and impossible dates or addresses stay.
    """
    pattern = "|".join(PATTERNS.values()).replace("\\", "\\\\").replace("'", "\\'")
    column = f"`{text}`"
    new = _steps(f"regexp_extract_all({column}, '{pattern}', 0)", f"`{secret}`")
    return F.expr(f"CASE WHEN {column} RLIKE '{pattern}' THEN array_join(zip_with(split({column}, '{pattern}', -1), {new}, "
                  f"(kept, new) -> concat(kept, coalesce(new, ''))), '') ELSE {column} END")


def pseudonymize_documents(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same rows and columns with pseudonyms in ``text_column``.

    The key is data of a table with one row, not part of the query, so neither ``explain()`` nor an
    event log shows it.  Repeated rows get the same pseudonyms; texts may be of any length.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = documents.sparkSession.createDataFrame([(hashlib.sha256(key.encode()).hexdigest(),)], "secret string")
    name = "_secret"
    while name in documents.columns:
        name += "_"
    return documents.withColumn(name, secret.scalar()).withColumn(text_column, pseudonymize(text_column, name)).drop(name)
