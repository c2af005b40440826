"""Personal data replaced by pseudonyms of the same format.

A Feistel network permutes numbers and dates within their format: rounds add
a keyed hash of one half to the other, so every value has one pseudonym and
no two values share one, and equal values stay linked across documents.
Only valid values count: card numbers by their check digit, addresses by
their ranges, dates by the calendar.  Mail addresses and secrets, which have
no small format to permute, get keyed hashes in their shape.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: What is looked for, first match first.
PATTERNS = {
    "email": r"(?<![\w\p{L}\p{M}.+-])[\w\p{L}\p{M}.+-]++@[\p{IsLatin}\p{M}\d-]++(?:\.[\p{IsLatin}\p{M}\d-]++)+",
    "secret": r"(?i:(?:token|secret|password|api_?key)\s?[=:]\s?[\"'])[A-Za-z0-9+/_=-]{16,}+",
    "date": r"(?<![\d.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w+(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
#: Digits that may hold a card number and others beside it, with the characters around them.
DIGITS = r"(?<!\d)[.-]?\d(?:[ -]?\d){12,}+-?"
#: How card numbers are usually written.
CARD_GROUPS = (r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{3}", r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}", r"\d{4}([ -])\d{6}\2\d{4,5}", r"\d{13,19}")
#: What may stand around one: no further digits, but a short number joined by a hyphen.
CARD_START, CARD_END = r"(?:(?<![\d.-])|(?<=(?<![\d.-])\d{1,4}-))", r"(?!\d|-(?!\d{1,4}(?![\d-])))"
#: Country calling codes; no code begins another, so they need no separator behind them.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: Days from 1900-01-01 to 2099-12-31, the product of the two halves that are permuted.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def _keyed(key: Column | str, *parts: Column) -> Column:
    """A keyed hash as a number of 60 bits."""
    digest = F.sha2(F.concat_ws("|", key if isinstance(key, Column) else F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: Column, tweak: Column) -> Column:
    """(high, low) permuted among all pairs below (high_size, low_size)."""
    halves = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))

    def turn(pair: Column, k: Column) -> Column:
        moved_high = F.when(k % 2 == 0, (pair.high + _keyed(key, tweak, k, pair.low)) % high_size).otherwise(pair.high)
        moved_low = F.when(k % 2 == 1, (pair.low + _keyed(key, tweak, k, pair.high)) % low_size).otherwise(pair.low)
        return F.struct(moved_high.cast("long").alias("high"), moved_low.cast("long").alias("low"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), halves, turn)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_digits(digits: Column, key: Column | str, tweak: str) -> Column:
    """Another string of as many digits, up to 36, each the pseudonym of one string."""
    n = F.length(digits)
    left = (n / 2).cast("int")
    size = lambda k: F.pow(F.lit(10.0), k).cast("long")
    pair = feistel(
        F.substr(digits, F.lit(1), left), F.substr(digits, left + 1, n - left), size(left), size(n - left),
        key, F.concat(F.lit(tweak), n.cast("string")),
    )
    return _with(pair, lambda p: F.concat(F.when(left > 0, F.lpad(p.high.cast("string"), left, "0")).otherwise(""), F.lpad(p.low.cast("string"), n - left, "0")))


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, one after another."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def put(done: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(done.out, F.when(digit, F.substr(digits, done.at + 1, F.lit(1))).otherwise(c)).alias("out"),
            (done.at + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(shape, ""), start, put, lambda done: done.out)


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of digits whose last one is the check digit: 0 if they are valid."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10


def _card(found: Column, key: Column) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = _with(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return F.when(check_sum(digits) == 0, _with(whole, lambda w: _filled(found, w))).otherwise(found)


def _phone(found: Column, key: Column) -> Column:
    """The country code stays, and all spellings of a number get one pseudonym."""
    code = F.regexp_extract(found, COUNTRY_CODE, 0)
    rest = F.substr(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _filled(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _date(found: Column, key: Column) -> Column:
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    pair = feistel((day / DAYS[1]).cast("long"), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, F.lit("date"))
    other = _with(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p.high * DAYS[1] + p.low).cast("int")).cast("string"))
    return F.when(day.isNull(), found).otherwise(other)


def _ip(found: Column, key: Column) -> Column:
    part = lambda k: F.split_part(found, F.lit("."), F.lit(k)).cast("long")
    pair = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key, F.lit("ip"))
    return _with(pair, lambda p: F.concat_ws(".", *((half / 256).cast("long").cast("string") if first else (half % 256).cast("string") for half in (p.high, p.low) for first in (True, False))))


def _email(found: Column, key: Column) -> Column:
    return F.concat(F.lit("user"), F.lpad(_keyed(key, F.lit("email"), F.lower(found)).cast("string"), 19, "0"), F.lit("@example.org"))


def _secret(found: Column, key: Column) -> Column:
    value = F.regexp_extract(found, r"[A-Za-z0-9+/_=-]+$", 0)
    name = F.substr(found, F.lit(1), F.length(found) - F.length(value))
    digest = F.sha2(F.concat_ws("|", key, F.lit("secret"), value), 512)
    return F.concat(name, F.substr(F.repeat(digest, 1 + (F.length(value) / 128).cast("int")), F.lit(1), F.length(value)))


def _number(found: Column, key: Column) -> Column:
    return _filled(found, permuted_digits(F.regexp_replace(found, r"\D", ""), key, "ssn"))


PSEUDONYMS = {"email": _email, "secret": _secret, "date": _date, "ip": _ip, "phone": _phone, "ssn": _number, "card": _card}
NO_CARDS = "|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind != "card")


def pattern_for(text: Column) -> Column:
    """What to look for in ``text``: ``NO_CARDS``, and the valid card numbers it holds.

    A pattern can't test check digits, and a short number beside a card looks
    like a part of it; so every reading of the digits is tried first.
    """
    def readings(digits: Column) -> Column:
        usual = (F.regexp_extract_all(digits, F.lit(f"{CARD_START}(?=({g}){CARD_END})"), F.lit(1)) for g in CARD_GROUPS)
        return F.concat(F.regexp_extract_all(digits, F.lit(PATTERNS["card"]), F.lit(0)), *usual)

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(DIGITS), F.lit(0)), readings))
    valid = F.array_distinct(F.filter(found, lambda c: check_sum(F.regexp_replace(c, r"\D", "")) == 0))
    with_cards = lambda v: F.concat(F.lit(f"{NO_CARDS}|{CARD_START}(?:"), F.array_join(v, "|"), F.lit(f"){CARD_END}"))
    return _with(valid, lambda v: F.when(F.size(v) > 0, with_cards(v)).otherwise(NO_CARDS))


def pseudonym(found: Column, key: Column) -> Column:
    """What replaces one match of the pattern for a text."""
    kinds = [(found.rlike(f"^(?:{PATTERNS[kind]})$"), PSEUDONYMS[kind](found, key)) for kind in PATTERNS]
    return reduce(lambda rest, k: F.when(k[0], k[1]).otherwise(rest), reversed(kinds), found)


def _one_value(spark: SparkSession, value: str) -> DataFrame:
    """``value`` as a table of one row, which plans do not print and no Python worker reads."""
    jvm = spark.sparkContext._jvm
    return DataFrame(spark._jsparkSession.createDataset(jvm.java.util.List.of(value), jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and n_replaced, how many values were.

    Other columns, nulls and texts without personal data stay as they are.
    The same ``key`` gives the same pseudonyms; keep it secret.  It comes into
    the plan as a subquery over one row, so no plan or event log shows it.
    """
    names = {c.lower() for c in docs.columns}
    sought, found, made = (next(f"_{n}{k}" for k in range(len(names) + 1) if f"_{n}{k}" not in names) for n in ("sought", "found", "made"))
    secret = next(f"_key{k}" for k in range(len(names) + 1) if f"_key{k}" not in names)
    docs = docs.withColumn(secret, _one_value(docs.sparkSession, key).scalar())
    matched = docs.withColumn(sought, pattern_for(F.col("text"))).withColumn(found, F.regexp_extract_all("text", F.col(sought), F.lit(0)))
    changed = matched.withColumn(made, F.when(F.size(found) > 0, F.transform(found, lambda m: pseudonym(m, F.col(secret)))))
    gaps = F.split("text", F.col(sought), -1)
    joined = F.array_join(F.flatten(F.zip_with(gaps, made, lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    replaced = F.size(F.filter(F.arrays_zip(F.col(found).alias("a"), F.col(made).alias("b")), lambda m: m.a != m.b))
    return changed.withColumns({
        "text": F.when(F.col(made).isNotNull(), joined).otherwise(F.col("text")),
        "n_replaced": F.when(F.col(made).isNotNull(), replaced).otherwise(0),
    }).drop(sought, found, made, secret)
