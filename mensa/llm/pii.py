"""Personal data in texts, found with column expressions only.

Patterns propose spans, checksums and number ranges confirm them (Luhn for
payment cards, remainder 97 for bank accounts), and words shortly before a
span raise its score.  Nothing is shuffled: every text is searched in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensa.llm.spans import Rule, find_all


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn's check: from the right, every second digit counts double, by the sum of its digits."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def passes_remainder_97(account: Column) -> Column:
    """Check of international bank accounts: the first four characters go to the
    end, letters become numbers from A = 10, and the number leaves 1 over 97."""
    solid = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(solid, 5, 40), F.substring(solid, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.when(c.between("A", "Z"), F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


# Countries by the number of characters in their account numbers, from the IBAN registry.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Country, two check digits and as many more characters as the country's accounts have, in groups or not.

    The length ends the match, so a word or number behind the account stays out
    of it.  Countries without a known length take all that follows.
    """
    kinds = [f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in sorted(ACCOUNT_CHARS.items())]
    other = f"(?!{'|'.join(ACCOUNT_CHARS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*kinds, other])})(?![A-Za-z0-9])"


# Possessive repeats and the looks behind keep the search linear in long runs
# of the same characters; they don't change what matches.
EMAIL = Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: v.isNotNull(), lambda t: t.contains("@"), 0.9, r"mail|contact|kontakt|correo|courriel")
IP = Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.0*(25[0-5]|2[0-4]\d|1?\d?\d)){3}$"),
          lambda t: t.contains("."), 0.5, r"\bip\b|address|adresse|server|host|dirección")
CARD = Rule("card", r"[0-9](?:[ -]?[0-9])++", lambda v: F.length(digits(v)).between(14, 19) & passes_luhn(digits(v)),
            lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){13}"), 0.7, r"card|visa|karte|carte|tarjeta")
PHONE = Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15),
             lambda t: t.contains("+"), 0.6, r"phone|call|tel|mobil|fax|llam")
ACCOUNT = Rule("iban", account_pattern(), passes_remainder_97,
               lambda t: t.rlike(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"), 0.9, r"iban|account|konto|compte|cuenta")

RULES = (EMAIL, IP, CARD, PHONE, ACCOUNT)
PLAIN_KINDS = ("email", "ip", "card", "phone")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start, end and score of each find.

    Null texts have no spans; repeated rows are searched each.
    """
    return documents.select("doc_id", find_all(F.col("text"), RULES).alias("spans"))
