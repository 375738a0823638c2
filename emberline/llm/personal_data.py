"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, matches

# Possessive quantifiers and the look-behinds keep every pattern linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Each country's account numbers have one length, so a word or number that follows is never taken in.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers of every country in groups of four, spaced or not."""
    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    forms = "|".join(f"(?:{codes.replace(' ', '|')}){body(length)}(?![A-Za-z0-9])"
                     for length, codes in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})"


IBAN = _iban_pattern()

KINDS = ("email", "ip", "card", "phone", "account", "iban")
# Words that make a number beside them likelier to be personal.
PAYMENT_CONTEXT = r"(?i)\b(card|credit|debit|visa|amex|account|karte|konto|carte|compte|tarjeta|cuenta)\b"
CONTEXT_LENGTH = 40
MIN_ACCOUNT_DIGITS = 13
# Evidence: a pattern alone, a passed checksum, a context word nearby.
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.4, 0.2, 0.3
MIN_SCORE = 0.6
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,text:string,score:double>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def valid_iban(text: Column) -> Column:
    """Mod-97 check: first four characters moved to the end, letters as 10 to 35."""
    compact = F.regexp_replace(text, r"\x20", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), add) == 1


def _spans(found: Column, kind: str, evidence) -> Column:
    """Spans whose evidence reaches the minimum score."""
    scored = F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["text"].alias("text"),
        evidence(m).cast("double").alias("score")))
    return F.filter(scored, lambda s: s["score"] >= MIN_SCORE).cast(_SPAN)


def personal_spans(text: Column) -> Column:
    """All personal data in a text, ordered by kind (as in ``KINDS``) and start.

    Emails, IPv4 addresses, payment cards and international phone numbers are
    certain once their checks pass. Shorter card or account numbers (13 to 15
    digits) need both the Luhn check and a payment word nearby; IBANs need the
    mod-97 check.
    """
    checked = PATTERN_SCORE + CHECKSUM_SCORE
    near = lambda m: F.when(F.concat_ws(" ", m["before"], m["after"]).rlike(PAYMENT_CONTEXT), CONTEXT_SCORE).otherwise(0.0)
    when = lambda test, score: F.when(test, score).otherwise(0.0)

    def card(m: Column) -> Column:
        d = digits(m["text"])
        return F.when(F.char_length(d).between(16, 19) & passes_luhn(d), checked + near(m)).otherwise(0.0)

    def account(m: Column) -> Column:
        d = digits(m["text"])
        return F.when(F.char_length(d).between(MIN_ACCOUNT_DIGITS, 15) & passes_luhn(d), PATTERN_SCORE + near(m)).otherwise(0.0)

    def octets(m: Column) -> Column:
        return F.forall(F.split(m["text"], r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))

    # Cards and accounts are judged from one pass over the numbers of the text; shorter numbers are neither.
    long_enough = lambda number: F.char_length(number) >= MIN_ACCOUNT_DIGITS
    return let(matches(text, NUMBER, CONTEXT_LENGTH, long_enough), lambda numbers: F.concat(
        _spans(matches(text, EMAIL), "email", lambda m: F.lit(checked)),
        _spans(matches(text, ADDRESS), "ip", lambda m: when(octets(m), checked)),
        _spans(numbers, "card", card),
        _spans(matches(text, PHONE), "phone",
               lambda m: when(F.char_length(digits(m["text"])).between(8, 15), checked)),
        _spans(numbers, "account", account),
        _spans(matches(text, IBAN), "iban", lambda m: when(valid_iban(m["text"]), checked))))


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_data") -> DataFrame:
    """Add an array of (kind, start, end, text, score) to every row.

    Rows are independent: repeated rows get equal results, a null or empty text
    gets an empty array, an empty table stays empty. An existing column named
    ``output`` is replaced.
    """
    return docs.withColumn(output, personal_spans(F.col(text)))
