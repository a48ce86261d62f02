"""Replaces personal data in texts by keyed pseudonyms of the same format.

Card, account, social security and phone numbers, IPv4 addresses and dates are turned
into a number of their format's range, and permuted there by a Feistel network: each
half is shifted in turn by a keyed hash of the other, modulo its size.  So every
pseudonym is a valid value of the same format, two values never share one, and a
value has the same one in every document, which keeps records linked.  Mail and IPv6
addresses and secret tokens have no small range; they get keyed digests of the
same shape.

Whoever has the key can restore the permuted values.  It is part of the query's plan,
so event logs of the run need the same protection as the key.

All of it is column expressions, evaluated inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EDGE, END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9.-]*\.[A-Za-z]{2,}"  # loops over single characters need no stack, however long the text
CARD = EDGE + r"\d(?:[ -]?\d){12,18}" + END
ADDRESS = EDGE + r"\d{1,3}(?:\.\d{1,3}){3}" + END
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}" + r"(?![\w-])"
DATE = EDGE + r"(?:(?:19|20)\d\d-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./](?:19|20)\d\d)" + r"(?![\w-])"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{32,}|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])"
FOREIGN = r"(?<![\w+])\+[2-9]\d{0,2}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?![\w-])"
SOCIAL = EDGE + r"\d{3}-\d{2}-\d{4}" + END
ACCOUNT = r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])"
ADDRESS_6 = r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])"
#: Texts without any of these hold nothing to replace.
HINT = "[0-9@]|AKIA[A-Z]{16}|[A-Fa-f]{32}"
#: One pass finds all kinds; where several fit at one place, the first of these counts.
ANY = "|".join((MAIL, SECRET, PHONE, FOREIGN, SOCIAL, DATE, ADDRESS, ADDRESS_6, ACCOUNT, CARD))
FIRST_DAY = "1900-01-01"
DAYS = (17, 4297)  # their product is the number of days from 1900 to 2099


def feistel(number: Column, high: int | Column, low: int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers 0 to ``high * low`` - 1."""
    halves = F.struct(F.floor(number / F.lit(low)).cast("long").alias("a"), F.pmod(number, F.lit(low)).cast("long").alias("b"))
    shift = lambda other, r, size: F.pmod(F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), r.cast("string"), other.cast("string")), 256), 1, 15), 16, 10).cast("long"), F.lit(size))

    def turn(s: Column, r: Column) -> Column:
        a = F.pmod(s["a"] + shift(s["b"], r, high), F.lit(high))
        return F.struct(a.alias("a"), F.pmod(s["b"] + shift(a, r, low), F.lit(low)).alias("b"))

    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), halves, turn, lambda s: s["a"] * low + s["b"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit counts double, as before a check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substr(digits, i, F.lit(1)).cast("int") * F.when((F.length(digits) - i) % 2 == 0, 2).otherwise(1)
    return F.aggregate(F.transform(places, lambda i: value(i) - F.when(value(i) > 9, 9).otherwise(0)), F.lit(0), lambda a, b: a + b)


def _fill(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``shape``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    isdigit = lambda c: c.rlike(r"\d")
    step = lambda s, c: F.struct(F.concat(s["text"], F.when(isdigit(c), F.substr(digits, s["next"], F.lit(1))).otherwise(c)).alias("text"),
                                 (s["next"] + isdigit(c).cast("int")).alias("next"))
    return F.reduce(F.split(shape, ""), start, step, lambda s: s["text"])


def _card(found: Column, key: str) -> Column:
    """Other digits with a right check digit; numbers without one are no cards and stay.

    The twelve digits before the check digit are permuted; the issuer's digits
    before them stay, as in a masked card.
    """
    digits = F.regexp_replace(found, r"\D", "")
    body, check = F.substr(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1)).cast("int")
    head, tail = F.substr(body, F.lit(1), F.length(body) - 12), F.right(body, F.lit(12))
    mixed = F.lpad(feistel(tail.cast("long"), 10 ** 6, 10 ** 6, key, "card").cast("string"), 12, "0")
    new = F.concat(head, mixed)
    digit = lambda d: F.pmod(10 - _luhn_sum(d) % 10, F.lit(10))
    return F.when(digit(body) == check, _fill(found, F.concat(new, digit(new).cast("string")))).otherwise(found)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = feistel(number, 1 << 16, 1 << 16, key, "address")
    octet = lambda k: F.pmod(F.shiftright(new, 8 * k), F.lit(256)).cast("string")
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *(octet(k) for k in (3, 2, 1, 0)))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """Another number; area and office codes that begin with 2 to 9, as codes in use do, stay such, and others stay others."""
    digits = F.regexp_replace(found, r"\D", "")
    lead, own = F.substr(digits, F.lit(1), F.length(digits) - 10), F.right(digits, F.lit(10))
    part = lambda a, n: F.substr(own, F.lit(a), F.lit(n)).cast("long")
    least = lambda code: F.when(code >= 200, 200).otherwise(0)
    size = lambda code: F.when(code >= 200, 800).otherwise(200)
    area, office = part(1, 3), part(4, 3)
    number = ((area - least(area)) * size(office) + office - least(office)) * 10_000 + part(7, 4)
    new = feistel(number, size(area) * size(office), 10_000, key, "phone")
    codes = F.floor(new / 10_000)
    padded = lambda value, n: F.lpad(value.cast("string"), n, "0")
    return _fill(found, F.concat(lead, padded(F.floor(codes / size(office)) + least(area), 3), padded(F.pmod(codes, size(office)) + least(office), 3),
                                 padded(F.pmod(new, F.lit(10_000)), 4)))


def _date(found: Column, key: str) -> Column:
    """Another day between 1900 and 2099 in the same notation; impossible dates stay.

    Of day and month, the first is the day unless only the other order gives a date.
    """
    iso, parts, sign = found.rlike(r"^\d{4}"), F.split(found, "[./-]"), F.regexp_extract(found, "[./]", 0)
    date = lambda y, m, d: F.try_to_date(F.concat_ws("-", parts[y], parts[m], parts[d]), "y-M-d")
    day_first = date(2, 1, 0)
    old = F.when(iso, date(0, 1, 2)).otherwise(F.coalesce(day_first, date(2, 0, 1)))
    start = F.lit(FIRST_DAY).cast("date")
    new = F.date_add(start, feistel(F.datediff(old, start), *DAYS, key, "date").cast("int"))
    shown = lambda n, part: F.when(F.length(part) == 2, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))
    first, second = F.when(day_first.isNotNull(), F.day(new)).otherwise(F.month(new)), F.when(day_first.isNotNull(), F.month(new)).otherwise(F.day(new))
    return (F.when(old.isNull(), found).when(iso, F.date_format(new, "yyyy-MM-dd"))
            .otherwise(F.concat(shown(first, parts[0]), sign, shown(second, parts[1]), sign, F.year(new).cast("string"))))


def _last_digits(found: Column, count: int, key: str, kind: str) -> Column:
    """The last ``count`` digits permuted, the others as they are."""
    digits = F.regexp_replace(found, r"\D", "")
    high, low = 10 ** (count - count // 2), 10 ** (count // 2)
    new = F.lpad(feistel(F.right(digits, F.lit(count)).cast("long"), high, low, key, kind).cast("string"), count, "0")
    return _fill(found, F.concat(F.substr(digits, F.lit(1), F.length(digits) - count), new))


def _account(found: Column, key: str) -> Column:
    """An international bank account number with its last eight digits permuted and right check digits; others stay."""
    plain = F.regexp_replace(found, " ", "")
    value = lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(c.try_cast("int"))
    rest = lambda text: F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    land, own = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5), F.length(plain))
    valid = (rest(F.concat(own, land, F.substr(plain, F.lit(3), F.lit(2)))) == 1) & own.rlike(r"\d{8}$")
    new = F.concat(F.substr(own, F.lit(1), F.length(own) - 8), _last_digits(F.right(own, F.lit(8)), 8, key, "account"))
    check = F.lpad((98 - rest(F.concat(new, land, F.lit("00")))).cast("string"), 2, "0")
    spaced = F.regexp_replace(F.concat(land, check, new), "(.{4})(?=.)", "$1 ")
    return F.when(~valid, found).when(found.contains(" "), spaced).otherwise(F.concat(land, check, new))


def _digest(found: Column, key: str) -> Column:
    return F.sha2(F.concat(F.lit(key + "|text|"), found), 256)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``ANY``."""
    mark = _digest(F.lower(found), key)
    token = F.left(F.repeat(mark, F.ceil(F.length(found) / 64).cast("int")), F.length(found))
    address_6 = F.concat(F.lit("2001:db8"), F.regexp_replace(F.left(mark, F.lit(24)), "(.{4})", ":$1"))
    return (F.when(found.contains("@"), F.concat(F.lit("user-"), F.left(mark, F.lit(16)), F.lit("@example.invalid")))
            .when(found.rlike("^AKIA"), F.concat(F.lit("AKIA"), F.upper(F.left(mark, F.lit(16)))))
            .when(found.rlike(f"^(?:{SECRET})$"), F.when((found == F.upper(found)) & (found != F.lower(found)), F.upper(token)).otherwise(token))
            .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
            .when(found.startswith("+"), _last_digits(found, 7, key, "foreign"))
            .when(found.rlike(f"^(?:{SOCIAL})$"), _last_digits(found, 9, key, "social"))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.contains(":"), F.when(found.contains("::") | (F.length(F.regexp_replace(found, "[^:]", "")) == 7), address_6).otherwise(found))
            .when(found.rlike("^[A-Z]"), _account(found, key))
            .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
            .otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced, and their count in ``pseudonyms``.

    A null text stays null, with a count of 0.  All other columns and rows are
    kept as they are; a column named ``pseudonyms`` is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col(f"`{column}`")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    between = F.split(text, ANY)
    new = F.transform(found, lambda f: pseudonym(f, key))
    joined = F.concat_ws("", F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    return (docs.withColumn("pseudonyms", F.greatest(F.size(F.coalesce(found, F.array().cast("array<string>"))), F.lit(0)))
            .withColumn(column, F.when(F.col("pseudonyms") > 0, joined).otherwise(text)))
