"""Format-preserving pseudonyms for personal data, by keyed permutations.

Phone, card and account numbers, addresses of machines and people, dates and
secrets are found by pattern and, where they have one, by their check digits or
calendar. Each value is then moved by a Feistel network within its own format:
digits stay digits and letters letters, a card keeps a right check digit, a
date stays a date. The same key gives equal values equal pseudonyms in all
documents, also where they are written with other separators, so they stay linked, and only holders of the key can undo them. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 3
#: Length of an account number by country; other countries' numbers end where their groups do.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
KNOWN_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
#: International calling codes of one and two digits; all others have three.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
MONTH = ("(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
         "|Nov(?:ember)?|Dec(?:ember)?)")
DAY, YEAR = r"(?:[0-2]?\d|3[01])", r"(?:19|20)\d\d"
#: Patterns of the values, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++(?<!\.)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "secret": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
              r"|(?<=(?:password|passwd|token|secret|api_key)[ ]{0,2}[=:][ ]{0,2}[\"']{0,1})[0-9A-Za-z_+/-]{8,}+",
    "iban": rf"(?<!\w)(?:{KNOWN_IBAN})(?!\w)"
            r"|(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?!\w|-)"
            rf"|(?<![\w./-])(?:{YEAR}/[01]\d/[0-3]\d|{DAY}(?:\.{DAY}\.|/{DAY}/|-{DAY}-){YEAR}"
            rf"|{DAY} {MONTH} {YEAR}|{MONTH} {DAY},? {YEAR})(?!\w|[./-]\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
             r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?!\w)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
DAY_FIRST = r"^(?:1[3-9]|[23]\d)[/-]\d{1,2}[/-]"
DATE_TURNS = 32
FIRST_DAY, DATE_SIDE = "1900-01-01", 270      # dates move within 270 * 270 days


def _byte(digest: Column, i: Column) -> Column:
    """A byte of a 64-digit hexadecimal digest as an integer; bytes repeat after the 32nd."""
    return F.conv(F.substr(digest, F.pmod(i - 1, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _moved(char: Column, by: Column, letters: int) -> Column:
    code = F.ascii(char)

    def within(first: int, size: int) -> Column:
        return F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))

    return (F.when(code.between(48, 57), within(48, 10)).when(code.between(97, 96 + letters), within(97, letters))
            .when(code.between(65, 64 + letters), within(65, letters)).otherwise(char))


def _half(half: Column, other: Column, turn: Column, key: str, letters: int) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other), 256)
    chars = F.transform(F.split(half, ""), lambda c, i: _moved(c, _byte(digest, i + 1), letters))
    return F.when(F.length(half) > 0, F.array_join(chars, "")).otherwise(half)


def permuted(value: Column, key: str, letters: int = 26) -> Column:
    """A keyed one-to-one map on the strings of one format.

    Digits move among digits, the first ``letters`` small and capital letters
    among themselves; all other characters stay.
    """
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("l"), F.substr(value, middle + 1).alias("r"))

    def turn(pair: Column, i: Column) -> Column:
        left = F.struct(_half(pair["l"], pair["r"], i * 2, key, letters).alias("l"), pair["r"].alias("r"))
        return F.element_at(F.transform(F.array(left), lambda p: F.struct(
            p["l"].alias("l"), _half(p["r"], p["l"], i * 2 + 1, key, letters).alias("r"))), 1)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda p: F.concat(p["l"], p["r"]))


def _number_pair(left: Column, right: Column, side: int, key: str) -> Column:
    """A keyed one-to-one map on pairs of numbers below ``side``."""
    def shift(other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)
        return F.conv(F.substr(digest, F.lit(1), F.lit(12)), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["l"] + shift(pair["r"], i), F.lit(side))
        return F.struct(pair["r"].alias("l"), moved.cast("long").alias("r"))

    return F.aggregate(F.array(*map(F.lit, range(2 * ROUNDS))),
                       F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turn)


def _luhn(digits: Column) -> Column:
    """The sum whose last digit is 0 for a right card number."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1))
        .otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _written_like(value: Column, plain: Column) -> Column:
    """The digits and letters of ``plain`` with the separators of ``value`` between them."""
    def spaced(new: Column) -> Column:
        def add(made: Column, c: Column) -> Column:
            taken = c.rlike("[0-9A-Z]")
            return F.struct(F.concat(made["text"], F.when(taken, F.substr(new, made["at"], F.lit(1))).otherwise(c)).alias("text"),
                            (made["at"] + taken.cast("int")).alias("at"))
        return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), add, lambda m: m["text"])

    # Through an array, so that the new characters are computed once and not for each place.
    return F.element_at(F.transform(F.array(plain), spaced), 1)


def _card(digits: Column, key: str) -> Column:
    n = F.length(digits)
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted(F.substr(digits, F.lit(2), n - 2), key))
    check = F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10))
    return F.concat(body, check.cast("string"))


def _phone(value: Column, key: str) -> Column:
    """Digits of a phone number; the calling code stays."""
    code = F.regexp_extract(value, CALLING_CODE, 0)
    return F.concat(_digits(code), permuted(F.substr(_digits(value), F.length(_digits(code)) + 1), key))


def _rest_97(account: Column) -> Column:
    """Remainder of an account number, country and check digits last, letters counting from 10."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda a, c: F.when(
        F.ascii(c) >= 65, (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97))


def _iban(value: Column, key: str) -> Column:
    country, body = F.substr(value, F.lit(1), F.lit(2)), permuted(F.substr(value, F.lit(5)), key)
    check = 98 - _rest_97(F.concat(body, country, F.lit("00")))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)


def _ip(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    pair = _number_pair(part[0].cast("int") * 256 + part[1].cast("int"),
                        part[2].cast("int") * 256 + part[3].cast("int"), 65536, key)
    return F.element_at(F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)), 1)


def _date_format(value: Column) -> Column:
    """The format of a date. With / or - the month comes first unless that number is above 12."""
    day, month = (F.when(value.rlike(r"^\d\d\D\d\d\D"), F.lit(2 * c)).otherwise(F.lit(c)) for c in "dM")
    mark = F.substr(F.regexp_extract(value, r"\d([./-])", 1), F.lit(1), F.lit(1))
    written = F.when(value.rlike("[A-Za-z]{4}"), F.lit("MMMM")).otherwise(F.lit("MMM"))
    return (F.when(value.rlike(r"^\d{4}"), F.concat(F.lit("yyyy"), mark, F.lit("MM"), mark, F.lit("dd")))
            .when(value.rlike("^[A-Za-z]"), F.concat(written, F.lit(" "), F.lit("d"), F.when(
                value.contains(","), F.lit(",")).otherwise(F.lit("")), F.lit(" yyyy")))
            .when(value.contains(" "), F.concat(F.when(value.startswith("0"), F.lit("dd")).otherwise(F.lit("d")), F.lit(" "),
                                                written, F.lit(" yyyy")))
            .when(value.rlike(DAY_FIRST) | (mark == "."), F.concat(day, mark, month, mark, F.lit("yyyy")))
            .otherwise(F.concat(month, mark, day, mark, F.lit("yyyy"))))


def _moved_day(day: Column, key: str) -> Column:
    pair = _number_pair(F.floor(day / DATE_SIDE), day % DATE_SIDE, DATE_SIDE, key)
    return F.element_at(F.transform(F.array(pair), lambda p: (p["l"] * DATE_SIDE + p["r"]).cast("int")), 1)


def _date(value: Column, key: str) -> Column:
    """A date of the same format; equal dates in different formats stay equal."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(p: Column) -> Column:
        # A date that shows its order by a day above 12 moves on until it does so again.
        last = F.aggregate(F.array(*map(F.lit, range(DATE_TURNS))), p["day"], lambda day, i: F.when(
            (i == 0) | p["day_first"] & (F.dayofmonth(F.date_add(first, day)) <= 12), _moved_day(day, key)).otherwise(day))
        return F.when(p["day"].between(0, DATE_SIDE**2 - 1),
                      F.call_function("date_format", F.date_add(first, last), p["format"])).otherwise(value)

    parts = F.transform(F.array(_date_format(value)), lambda f: F.struct(
        f.alias("format"), value.rlike(DAY_FIRST).alias("day_first"),
        F.datediff(F.call_function("try_to_date", value, f), first).alias("day")))
    return F.element_at(F.transform(parts, moved), 1)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; values that fail their check stay as they are."""
    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    digits = _digits(value)
    at = F.instr(value, "@")
    hexadecimal = value.rlike("^[0-9a-f]+$")
    return (F.when(at > 0, F.concat(permuted(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at)))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permuted(F.substr(value, F.lit(5)), key)))
            .when(whole("iban"), F.when(_rest_97(F.concat(F.regexp_replace(F.substr(value, F.lit(5)), " ", ""),
                                                          F.substr(value, F.lit(1), F.lit(4)))) == 1,
                                        _written_like(value, _iban(F.regexp_replace(value, " ", ""), key))).otherwise(value))
            .when(whole("ip"), _ip(value, key))
            .when(whole("date"), _date(value, key))
            .when(whole("phone"), F.when(F.length(digits).between(9, 15), _written_like(value, _phone(value, key)))
                  .otherwise(value))
            .when(whole("ssn"), F.concat(F.substr(value, F.lit(1), F.lit(1)), permuted(F.substr(value, F.lit(2)), key)))
            .when(whole("card"), F.when(_luhn(digits) % 10 == 0, _written_like(value, _card(digits, key))).otherwise(value))
            .when(hexadecimal, permuted(value, key, letters=6)).otherwise(permuted(value, key)))


def replace_personal_data(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal data in ``column`` and add ``n_replaced``, the number of values replaced.

    Everything else in the text stays as it is, and so do null and empty
    texts (0 values). An existing column ``n_replaced`` is replaced.
    """
    text = F.col(column)
    # Every pattern needs a digit, an @ or a named secret.
    may_hold = text.rlike(r"[0-9@]|(?:password|passwd|token|secret|api_key) {0,2}[=:]")
    found = docs.withColumn("_found", F.when(may_hold, F.regexp_extract_all(text, F.lit(ANY), 0)))
    found = found.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))))
    pieces = F.zip_with(F.split(text, ANY, -1), F.col("_new"),
                        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return (found.withColumn(column, F.when(F.col("_new").isNotNull(), F.array_join(pieces, "")).otherwise(text))
            .withColumn("n_replaced", F.when(F.col("_new").isNotNull(), changed).otherwise(0))
            .drop("_found", "_new"))
