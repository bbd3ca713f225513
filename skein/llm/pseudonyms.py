"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values that pass their own check (check digit, octets, calendar) go through a
keyed Feistel permutation of their format: a card number becomes another valid
card number, a date another date. A permutation never merges two values, and
a value gets the same pseudonym in every document, so records stay linked.
Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.tables import read_table

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Without country code or brackets: 3-3-4 digits, or an area code with its leading zero.
PLAIN_PHONE = (r"(?<!\d)(?<!\d[.,-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8}|0\d\d[ -]\d{4}[ -]\d{4}(?![ -]\d))"
               r"(?!\d)(?![.-]\d)")
_OTHER = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, PHONE, PLAIN_PHONE))
#: Neighbouring numbers that may hold a card number, up to where another value begins.
CARDS = rf"(?<!\d)(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{_OTHER})\d++)*+"
ANY = f"{_OTHER}|{CARDS}"
#: Lengths of card numbers, the usual ones first, and how numbers of the large issuers begin.
CARD_LENGTHS = (16, 15, 14, 19, 13, 18, 17)
ISSUERS = "^(?:2[2-7]|3[04-9]|[456])"
ROUNDS = 8
DAYS = 1 << 16
KEY_SETTING = "spark.skein.pseudonym.key"


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    """Keyed digest of the parts, in hexadecimal."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts], F.lit(key)), 256)


def _permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs with ``left`` below ``lefts`` and
    ``right`` below ``rights``: Feistel rounds that add a digest of one half to
    the other. Gives a struct of ``l`` and ``r``."""
    def pair(l: Column, r: Column) -> Column:
        return F.struct(l.cast("long").alias("l"), r.cast("long").alias("r"))

    def mask(half: Column, i: Column, size: Column) -> Column:
        return F.conv(F.substring(_keyed(key, kind, lefts, rights, i, half), 1, 15), 16, 10).cast("long") % size

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), pair(left, right),
        lambda s, i: F.when(i % 2 == 1, pair((s["l"] + mask(s["r"], i, lefts)) % lefts, s["r"]))
        .otherwise(pair(s["l"], (s["r"] + mask(s["l"], i, rights)) % rights)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, 2 to 18 of them."""
    tail = F.floor(F.length(digits) / 2).cast("int")
    head = F.length(digits) - tail
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = _permuted(F.substr(digits, F.lit(1), head).cast("long"), F.substr(digits, head + 1, tail).cast("long"), power(head), power(tail), key, kind)
    return F.element_at(F.transform(F.array(pair), lambda s: F.concat(
        F.lpad(s["l"].cast("string"), head, F.lit("0")), F.lpad(s["r"].cast("string"), tail, F.lit("0")))), 1)


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` and it a valid card number."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, one after another."""
    def sign(i: Column) -> Column:
        own = F.substr(pattern, i, F.lit(1))
        nth = F.length(_digits(F.substr(pattern, F.lit(1), i)))
        return F.when(own.rlike("[0-9]"), F.substr(digits, nth, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(pattern)), sign), "")


def _card(value: Column, key: str) -> Column:
    """``value`` with the digits of another valid card number."""
    digits = _digits(value)
    other = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return _refilled(value, F.element_at(F.transform(F.array(other), lambda o: F.concat(o, check_digit(o))), 1))


def _cards(value: Column, key: str) -> Column:
    """Neighbouring numbers with every card number among them replaced.

    A card number is one number or several in a row whose last digit is the
    check digit. Where two overlap, the likelier length and beginning decide.
    """
    def stretch(numbers: Column, i: Column, j: Column) -> Column:
        return F.array_join(F.slice(numbers, i, j - i + 1), "")

    def candidate(numbers: Column, i: Column, j: Column) -> Column:
        digits = _digits(stretch(numbers, i, j))
        rank = F.array_position(F.array(*[F.lit(n) for n in CARD_LENGTHS]), F.length(digits))
        valid = (rank > 0) & F.when(rank > 0, check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1))
        return F.when(valid, F.struct(i.alias("i"), j.alias("j"), (rank + F.when(digits.rlike(ISSUERS), 0).otherwise(len(CARD_LENGTHS))).alias("rank")))

    def chosen(found: Column, new: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        return F.when((F.size(found) == 0) | (last["j"] < new["i"]), F.concat(found, F.array(new))) \
            .when(new["rank"] < last["rank"], F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(new))).otherwise(found)

    def rebuilt(numbers: Column, cards: Column) -> Column:
        def end(k: Column) -> Column:
            return F.when(k > 0, F.try_element_at(cards, F.greatest(k, F.lit(1)))["j"]).otherwise(0)
        parts = F.transform(cards, lambda c, k: F.concat(stretch(numbers, end(k) + 1, c["i"] - 1), _card(stretch(numbers, c["i"], c["j"]), key)))
        return F.concat(F.array_join(parts, ""), stretch(numbers, end(F.size(cards)) + 1, F.size(numbers)))

    def replaced(numbers: Column) -> Column:
        count = F.size(numbers)
        candidates = F.filter(F.flatten(F.transform(F.sequence(F.lit(1), count), lambda i: F.transform(
            F.sequence(i, F.least(count, i + max(CARD_LENGTHS) - 1)), lambda j: candidate(numbers, i, j)))), lambda c: c.isNotNull())
        cards = F.element_at(F.transform(F.array(candidates), lambda c: F.aggregate(c, F.slice(c, 1, 0), chosen)), 1)
        return F.element_at(F.transform(F.array(cards), lambda c: rebuilt(numbers, c)), 1)

    return F.element_at(F.transform(F.array(F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0))), replaced), 1)


def _local_digits(value: Column, key: str, kind: str, most: int) -> Column:
    """``value`` with its last digits permuted, ``most`` at most."""
    digits = _digits(value)
    kept = F.greatest(F.length(digits) - most, F.lit(0))
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), kept), permuted_digits(F.substr(digits, kept + 1, F.lit(most)), key, kind)))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("int")
    valid = F.greatest(*[part(i) for i in range(1, 5)]) < 256
    pair = _permuted(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, "address")
    return F.when(valid, F.element_at(F.transform(F.array(pair), lambda s: F.concat_ws(
        ".", *[(F.shiftright(s[h], b) % 256).cast("string") for h in "lr" for b in (8, 0)])), 1)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Days move within their 179 years, counted from 1900. Dates with slashes
    are read day first, and month first where only that is a date; those stay
    so, for which they move on until their day is none of a month's first 12."""
    start = F.lit("1900-01-01").cast("date")

    def moved(form: str, month_first: bool = False) -> Column:
        days = F.datediff(F.try_to_timestamp(value, F.lit(form)), start)
        within = F.pmod(days, F.lit(DAYS))
        date = lambda day: F.date_add(start, (days - within + day).cast("int"))

        def step(day: Column) -> Column:
            pair = _permuted(F.shiftright(day, 8), day % 256, F.lit(256), F.lit(256), key, "date")
            return F.element_at(F.transform(F.array(pair), lambda s: s["l"] * 256 + s["r"]), 1)
        day = step(within)
        if month_first:
            day = F.aggregate(F.sequence(F.lit(1), F.lit(99)), day, lambda d, _: F.when(F.dayofmonth(date(d)) > 12, d).otherwise(step(d)))
        return F.date_format(date(day), form)

    slashes = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy", month_first=True))
    return F.coalesce(F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("/"), slashes).otherwise(moved("dd.MM.yyyy")), value)


def _email(value: Column, key: str) -> Column:
    """Letters from a keyed digest, at a domain that is reserved for examples."""
    letters = lambda kind, part, n: F.translate(F.substring(_keyed(key, kind, part), 1, n), "0123456789abcdef", "bcdfghjklmnprstv")
    name, domain = F.substring_index(F.lower(value), "@", 1), F.substring_index(F.lower(value), "@", -1)
    return F.concat(letters("name", F.concat_ws("@", name, domain), 12), F.lit("@"), letters("domain", domain, 8), F.lit(".example"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail their check stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.when(value.contains("@"), _email(value, key)) \
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), _address(value, key)) \
        .when(whole(r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"), _date(value, key)) \
        .when(whole(r"\d{3}-\d{2}-\d{4}"), _local_digits(value, key, "social", 9)) \
        .when(value.rlike(r"^[+(]") | whole(PLAIN_PHONE), _local_digits(value, key, "phone", 10)) \
        .otherwise(_cards(value, key))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced.

    Found are e-mail and IPv4 addresses, phone, card and social security
    numbers and dates, in whole texts. Everything between them stays as it
    is; null and empty texts and all other columns stay too. ``key`` must be
    kept secret and decides all pseudonyms.
    """
    text = F.col(text_col)
    values = F.regexp_extract_all(text, F.lit(ANY), 0)
    between = F.split(text, ANY, -1)
    replaced = F.array_join(F.zip_with(between, values, lambda b, v: F.concat(b, F.when(v.isNull(), "").otherwise(pseudonym(v, key)))), "")
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]"), replaced).otherwise(text))


def secret_key(spark: SparkSession) -> str:
    """The key of the session, from ``spark.skein.pseudonym.key``. Unset, it is a
    fixed one, whose pseudonyms anyone with this library can undo."""
    return spark.conf.get(KEY_SETTING, "not secret")


def pseudonyms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, secret_key(spark)).select("doc_id", "text")
