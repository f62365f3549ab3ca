"""Personal numbers replaced by keyed pseudonyms of the same format, in SQL functions only.

Card numbers (with a valid check digit), dates that exist, telephone and social-security
numbers, IPv4 addresses, the names of e-mail addresses and the values of credentials pass
through a Feistel network over exactly the values of their format. It is a permutation for
each key: equal values get equal pseudonyms in every document, different ones stay
different, and the result still is a card number, a date and so on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table

ROUNDS = 8
#: Characters that go through the network at once; longer names go in pieces.
PIECE = 22
FIRST_DAY = "1880-01-01"
#: Days from FIRST_DAY that dates are permuted within, as two factors.
DAYS = (300, 270)
#: The same for dates that can only be month/day/year, counting days from the 13th of a month on.
LATE_DAYS = (221, 222)
LATE_DAYS_PER_MONTH = 18.437

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = (
    r"(?<![0-9-])[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9-])|(?<![0-9/.])[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}(?![0-9/])"
    r"|(?<![0-9/.])[0-9]{1,2}([/.])[0-9]{1,2}\1[0-9]{4}(?![0-9])"
)
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{1,7}|[0-9]{4}([ -])[0-9]{6}\3[0-9]{5})(?![0-9])"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![0-9])|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
CREDENTIAL = r"\bAKIA[0-9A-Z]{16}\b|\b(?i:password|passwd|token|secret|api_?key) {0,3}[=:] {0,3}[\"']?[A-Za-z0-9]{8,128}+"
PATTERN = "|".join([EMAIL, CREDENTIAL, ADDRESS, DATE, CARD, PHONE, SOCIAL])


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, tweak: Column, key: str) -> Column:
    """Permute the pairs of left < left_size and right < right_size; a struct of both.

    Each round adds a keyed hash of one half to the other, modulo the size of that half.
    """

    def turn(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i.cast("string"), state["b"].cast("string")), 256)
        step = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, left_size).otherwise(right_size)
        return F.struct(state["b"].alias("a"), ((state["a"] + step % size) % size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_text(text: Column, radix: int, kind: str, key: str) -> Column:
    """Permute strings of equal length over the digits of ``radix`` (10 or 36)."""

    def piece(i: Column) -> Column:
        part = F.substr(text, i * PIECE + 1, F.lit(PIECE))
        half = F.floor(F.length(part) / 2).cast("int")
        rest = F.length(part) - half
        number = lambda s: F.coalesce(F.conv(s, radix, 10).cast("long"), F.lit(0))
        size = lambda n: F.pow(F.lit(float(radix)), n).cast("long")
        tweak = F.concat_ws(":", F.lit(kind), F.length(text), i)
        out = feistel(number(F.substr(part, F.lit(1), half)), number(F.substr(part, half + 1, rest)), size(half), size(rest), tweak, key)
        digits = lambda n, width: F.lpad(F.lower(F.conv(n.cast("string"), 10, radix)), width, F.lit("0"))
        return with_value(out, lambda s: F.concat(F.when(half > 0, digits(s["a"], half)).otherwise(""), digits(s["b"], rest)))

    last = F.floor((F.length(text) - 1) / PIECE).cast("int")
    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), last), piece), ""))


def refill(shape: Column, fresh: Column, keep: str) -> Column:
    """``shape`` with its characters of the class ``keep`` replaced in order by ``fresh``."""

    def character(i: Column) -> Column:
        own = F.substr(shape, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), f"[^{keep}]", ""))
        new = F.substr(fresh, place, F.lit(1))
        return F.when(own.rlike(f"[{keep}]"), F.when(own.rlike("[A-Z]"), F.upper(new)).otherwise(new)).otherwise(own)

    return F.when(F.length(shape) == 0, shape).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), character), ""))


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` is 0 if the last digit counts twice, else 1."""
    backwards = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    value = lambda d, i: F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(backwards, lambda d, i: value(d.cast("int"), i)), F.lit(0), lambda s, d: s + d)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column, key: str) -> Column:
    digits = _digits(match)
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, "card", key)
    whole = with_value(body, lambda b: F.concat(b, ((10 - luhn_sum(b, 0) % 10) % 10).cast("string")))
    return with_value(whole, lambda fresh: refill(match, fresh, "0-9"))


def _written(date: Column, form: str, match: Column) -> Column:
    """``date`` in ``form``, with leading zeros if ``match`` has two digits for day and month."""
    padded = form.replace("M", "MM").replace("d", "dd")
    return F.when(F.length(match) == 10, F.date_format(date, padded)).otherwise(F.date_format(date, form))


def _date(match: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(match, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    size, width = DAYS[0] * DAYS[1], DAYS[1]
    moved = feistel(F.floor(day / width), day % width, F.lit(DAYS[0]), F.lit(width), F.lit("date"), key)
    fresh = with_value(moved, lambda s: _written(F.date_add(F.lit(FIRST_DAY).cast("date"), (s["a"] * width + s["b"]).cast("int")), form, match))
    return F.when((day >= 0) & (day < size), fresh)


def _month_first(match: Column, key: str) -> Column:
    """The pseudonym of a month/day/year date whose day is above 12, with such a day again.

    Any other could be read as day/month/year and would clash with the pseudonyms of those.
    Each month has 12 earlier days, so leaving them out gives consecutive numbers.
    """
    first, form, width = F.lit(FIRST_DAY).cast("date"), "M/d/yyyy", LATE_DAYS[1]
    date = F.try_to_timestamp(match, F.lit(form)).cast("date")
    month = (F.year(date) - int(FIRST_DAY[:4])) * 12 + F.month(date) - 1
    number = F.datediff(date, first) - 12 * (month + 1)
    start = lambda m: F.datediff(F.add_months(first, m), first) - 12 * m  # number of the 13th of month m

    def dated(n: Column) -> Column:
        near = F.floor(n / LATE_DAYS_PER_MONTH).cast("int")
        months = F.filter(F.sequence(F.greatest(near - 2, F.lit(0)), near + 2), lambda m: start(m) <= n)
        return with_value(F.array_max(months), lambda m: F.date_add(F.add_months(first, m), (n - start(m) + 12).cast("int")))

    moved = feistel(F.floor(number / width), number % width, F.lit(LATE_DAYS[0]), F.lit(width), F.lit("late date"), key)
    fresh = with_value(with_value(moved, lambda s: s["a"] * width + s["b"]), lambda n: _written(dated(n), form, match))
    return F.when((F.day(date) > 12) & (number >= 0) & (number < LATE_DAYS[0] * width), fresh)


def _address(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("int"))
    half = lambda i: F.get(parts, F.lit(i)) * 256 + F.get(parts, F.lit(i + 1))
    moved = feistel(half(0), half(2), F.lit(65536), F.lit(65536), F.lit("address"), key)
    octets = lambda s: F.concat_ws(".", *[F.floor(s[n] / 256) if high else s[n] % 256 for n in "ab" for high in (True, False)])
    return F.when(F.forall(parts, lambda p: p < 256), with_value(moved, octets))


def _tail(match: Column, head: str, kind: str, key: str, keep: str) -> Column:
    """Keep what the pattern ``head`` matches and permute the rest."""
    tail = F.regexp_replace(match, head, "")
    plain = F.regexp_replace(F.lower(tail), f"[^{keep.replace('A-Z', '')}]", "")
    fresh = permute_text(plain, 10 if keep == "0-9" else 36, kind, key)
    return F.concat(F.substr(match, F.lit(1), F.length(match) - F.length(tail)), with_value(fresh, lambda f: refill(tail, f, keep)))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN; itself if it isn't valid."""
    name = F.substring_index(match, "@", 1)
    fresh_name = permute_text(F.regexp_replace(F.lower(name), "[^a-z0-9]", ""), 36, "name", key)
    fresh = (
        F.when(match.rlike("^[^ =:]+@"), F.concat(with_value(fresh_name, lambda f: refill(name, f, "A-Za-z0-9")), F.substr(match, F.length(name) + 1)))
        .when(match.rlike("^AKIA[0-9A-Z]{16}$"), _tail(match, "^AKIA", "credential", key, "A-Za-z0-9"))
        .when(match.rlike("[=:]"), _tail(match, "^[A-Za-z_]+ *[=:] *[\"']?", "credential", key, "A-Za-z0-9"))
        .when(match.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), _address(match, key))
        .when(match.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), _date(match, "yyyy-M-d", key))
        .when(match.rlike("^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), _date(match, "yyyy/M/d", key))
        .when(match.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.coalesce(_date(match, "d/M/yyyy", key), _month_first(match, key)))
        .when(match.rlike("^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"), _date(match, "d.M.yyyy", key))
        .when(match.rlike("^[0-9]") & (F.length(_digits(match)) >= 13), F.when(luhn_sum(_digits(match), 1) % 10 == 0, _card(match, key)))
        .when(match.rlike(r"^\+"), _tail(match, r"^\+[0-9]{1,3}(?=[ .(-])|^\+[0-9]", "phone", key, "0-9"))
        .otherwise(_tail(match, "^(?![^0-9]*[0-9])", "number", key, "0-9"))
    )
    return F.coalesce(fresh, match)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``n_pseudonyms``.

    All else in a text stays as it is, and so do the other columns. A null text stays null
    and has none. Whoever has the key can link and undo pseudonyms, so keep it secret.
    """
    text = F.col("text")
    matches = F.when(text.rlike("[0-9@]|[=:] *[\"']?[A-Za-z0-9]{8}"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    found = docs.withColumn("_found", F.coalesce(matches, F.array().cast("array<string>")))
    found = found.withColumn("_fresh", F.transform("_found", lambda m: pseudonym(m, key)))
    between = F.split(text, PATTERN, -1)
    joined = F.array_join(F.zip_with(between, F.col("_fresh"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_fresh"), lambda x: x["_found"] != x["_fresh"]))
    return found.withColumns({"text": F.when(F.size("_found") > 0, joined).otherwise(text), "n_pseudonyms": changed}).drop("_found", "_fresh")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with personal numbers replaced by pseudonyms."""
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
