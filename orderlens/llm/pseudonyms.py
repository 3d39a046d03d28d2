"""Replacing personal data in texts by pseudonyms of the same format.

Card numbers, phone numbers, IP addresses, social security numbers and dates are checked, then
permuted among the values of their format by a keyed Feistel network: a card stays a number with a
right check digit, a date stays a date.  Equal values get equal pseudonyms in all documents, however
they are spaced, so records stay linked, and different values never collide.  E-mail addresses and access
tokens, which have no format to count through, get keyed digests.  All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w/-]|\.\d)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
#: International phone numbers that are whole after these digits, so that a number after them is another one:
#: by countries of ten and of eight digits, and in the usual groups of nine digits or more.
WHOLE_PHONES = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"\+(?:4[57]|65|85[23])(?:[ .-]?\d){8}",
    r"\+\d{9,15}",
    r"\+\d{1,3}[ .-]?(?:\(\d{3,4}\)|\d{3,4})[ .-]?(?:\d{3}[ .-]?\d{3,4}|\d{4}[ .-]?\d{4})",
    r"\+\d{1,3}[ .-]?(?:\(\d\d\)|\d\d)[ .-]?(?:\d{3,4}[ .-]?\d{4}|\d{6,8})",
)
#: What is no group of a phone number though it begins with digits: other personal data.
OTHER = rf"{IP}|{DATE}|{SSN}|\d{{3}}-\d{{3}}-\d{{4}}(?!\w)|\d{{4}}(?:[ -]\d{{4}}){{3}}(?!\w)|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}(?!\w)"
PHONE = (
    rf"(?<![\w+])(?:(?:{'|'.join(WHOLE_PHONES)})(?!\w|[.-]\d)"
    rf"|(?:\+\d{{1,3}}[ .-]?(?:\(\d{{2,4}}\)|\d{{2,4}})(?:(?: (?!{OTHER})|[.-]?)\d{{2,4}}){{2,3}}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w))"
)
#: Kinds of personal data by pattern.  Each can only begin where a run of its characters begins, so that
#: a long text is read once.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": IP,
    "date": DATE,
    "ssn": SSN,
    "phone": PHONE,
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "token": r"(?<!\w)(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{32,}+(?!\w)",
}
ANY = "|".join(PATTERNS.values())
#: Days from 1900-01-01 to 2099-12-31, as the product that a date is split by.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def permuted(high: Column, low: Column, highs: Column, lows: Column, key: str, undo: bool = False) -> Column:
    """Permute the pairs of a number below ``highs`` and one below ``lows``; a struct of ``a`` and ``b``.

    In each round one half moves on by a keyed digest of the other.  ``undo`` finds the original.
    """

    def moved(n: Column, by: Column, size: Column, number: Column, sign: int) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), number, size, by), 256)
        return F.pmod(n + sign * F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size), size)

    def forth(s: Column, number: Column) -> Column:
        return F.struct(s["b"].alias("a"), moved(s["a"], s["b"], s["of_a"], number, 1).alias("b"), s["of_b"].alias("of_a"), s["of_a"].alias("of_b"))

    def back(s: Column, number: Column) -> Column:
        return F.struct(moved(s["b"], s["a"], s["of_b"], number, -1).alias("a"), s["a"].alias("b"), s["of_b"].alias("of_a"), s["of_a"].alias("of_b"))

    start = F.struct(*(c.cast("long").alias(n) for c, n in zip((high, low, highs, lows), ("a", "b", "of_a", "of_b"), strict=True)))
    numbers = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(numbers, start, back if undo else forth)


def power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str, undo: bool = False) -> Column:
    """Permute the strings of as many digits, from 2 to 36."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    high, low = F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size)
    pair = permuted(high, low, power_of_ten(left), power_of_ten(size - left), key, undo)
    # One struct, taken apart in a lambda, so that it is computed once.
    joined = F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), size - left, "0")))
    return F.element_at(joined, 1)


def check_sum(digits: Column) -> Column:
    """Luhn's sum: from the right, each second digit counts double, less 9 if that has two digits."""

    def weight(digit: Column, n: Column) -> Column:
        value = digit.cast("int")
        return value * (1 + n % 2) - F.when((n % 2 == 1) & (value > 4), 9).otherwise(0)

    weighed = F.transform(F.split(F.reverse(digits), ""), weight)
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def only_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def with_digits(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by ``digits``, in order."""
    place = lambda n: F.length(only_digits(F.substring(found, F.lit(1), n)))
    one = lambda c, n: F.when(c.rlike("[0-9]"), F.substring(digits, place(n + 1), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(found, ""), one), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def card(found: Column, key: str) -> Column:
    """Another number with a right check digit; what has a wrong one is no card and stays."""

    def permute(digits: Column) -> Column:
        own = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        checked = let(own, lambda d: F.concat(d, F.pmod(-check_sum(F.concat(d, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(check_sum(digits) % 10 == 0, let(checked, lambda d: with_digits(found, d))).otherwise(found)

    return let(only_digits(found), permute)


def ssn(found: Column, key: str) -> Column:
    """Another valid number: its parts are never 000, 00 or 0000, and the first is neither 666 nor above 899."""
    area, group, serial = (F.substring(found, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    low = (group - 1) * 9999 + serial - 1
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), low, F.lit(898), F.lit(99 * 9999), key)

    def written(p: Column) -> Column:
        parts = (p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), 3), (F.floor(p["b"] / 9999) + 1, 2), (p["b"] % 9999 + 1, 4)
        return F.concat_ws("-", *(F.lpad(part.cast("string"), size, "0") for part, size in parts))

    return let(pair, written)


def phone(found: Column, key: str) -> Column:
    """The last ten digits change, or all but the first of a shorter number; what is before them names the country."""

    def permute(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - 10, F.when(found.startswith("+"), 1).otherwise(0))
        other = permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key)
        return let(F.concat(F.substring(digits, F.lit(1), kept), other), lambda d: with_digits(found, d))

    return let(only_digits(found), permute)


def ip(found: Column, key: str) -> Column:
    def permute(parts: Column) -> Column:
        part = lambda n: parts[n].cast("long")
        pair = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(1 << 16), F.lit(1 << 16), key)
        halves = lambda half: [F.floor(half / 256).cast("string"), (half % 256).cast("string")]
        return let(pair, lambda p: F.concat_ws(".", *halves(p["a"]), *halves(p["b"])))

    return let(F.split(found, r"\."), permute)


def date(found: Column, key: str) -> Column:
    """Another day of the years 1900 to 2099, in the same notation; what is no day of these stays."""
    # Notations by separator: how a date is read, and how its pseudonym is written.
    shapes = {
        "-": [("yyyy-MM-dd", "yyyy-MM-dd")],
        "/": [("d/M/yyyy", "dd/MM/yyyy"), ("M/d/yyyy", "MM/dd/yyyy")],
        ".": [("d.M.yyyy", "dd.MM.yyyy")],
    }
    first = F.lit(FIRST_DAY).cast("date")

    def moved(read: str, written: str) -> Column:
        def permute(day: Column) -> Column:
            pair = permuted(F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key)
            other = let(pair, lambda p: F.date_add(first, (p["a"] * DAYS[1] + p["b"]).cast("int")))
            return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(other, written))

        return let(F.datediff(F.try_to_timestamp(found, F.lit(read)).cast("date"), first), permute)

    by_separator = [F.when(found.contains(mark), F.coalesce(*(moved(*shape) for shape in own))) for mark, own in shapes.items()]
    return F.coalesce(*by_separator, found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a match of :data:`ANY`."""
    is_kind = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    digest = lambda value: F.sha2(F.concat(F.lit(key), value), 256)
    token = F.substring(F.repeat(digest(found), F.ceil(F.length(found) / 64).cast("int")), F.lit(1), F.length(found))
    return (
        F.when(found.contains("@"), F.concat(F.lit("user-"), F.substring(digest(F.lower(found)), 1, 16), F.lit("@example.invalid")))
        .when(is_kind("ip"), ip(found, key))
        .when(is_kind("date"), date(found, key))
        .when(is_kind("ssn"), ssn(found, key))
        .when(is_kind("phone"), phone(found, key))
        .when(is_kind("card"), card(found, key))
        .otherwise(token)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay, null texts too.

    Whoever has the ``key`` can tell which pseudonym belongs to a known value, so keep it secret and
    use the same one for all corpora that are to stay linked.
    """
    text = F.col("text")
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = F.zip_with(between, F.transform(found, lambda f: pseudonym(f, key)), lambda b, f: F.concat(b, F.coalesce(f, F.lit(""))))
    # Every kind has a digit or an @; texts without either are left as they are.
    return docs.withColumn("text", F.when(text.rlike("[0-9@]"), F.array_join(replaced, "")).otherwise(text))
