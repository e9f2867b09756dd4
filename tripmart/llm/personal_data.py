"""Personal data in texts, found and confirmed with SQL functions only.

A regular expression proposes spans of each kind, a validator confirms them
(Luhn's checksum for cards, the remainder by 97 for IBANs, ranges and digit
counts for the others), and words shortly before a span raise its score.  Kinds
whose form alone says little count only with such a word.

The expressions match what the plain ones in the comments match, but take time
in proportion to the text: a run of characters is tried from its start only.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Every second digit from the right is doubled, less 9 if over 9; the sum must end in 0."""
    backwards = F.split(F.reverse(_digits(found)), "")
    worth = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _remainder_97(found: Column) -> Column:
    """With the first four characters moved to the end and letters as 10 to 35, the number must leave 1."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.transform(moved, value), F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


#: Characters in an IBAN, without spaces, and the countries whose IBANs have so many.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Groups of four, as many as the country's IBANs have, so that a span ends before other capitals or digits; any number for other countries."""
    rest = lambda n: f"(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [f"(?:{countries})[0-9]{{2}}{rest(n)}" for n, countries in IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    #: A text without this can't hold the kind.
    needs: str
    score: float = 0.7


KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda s: F.lit(True),
        "mail|contact|write",
        "@",
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+) with parts of at most 255
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda s: ~s.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])") & ~s.rlike("[1-9][0-9]{3}"),
        r"\bip\b|address|host|server",
        ".",
    ),
    # [0-9]([\x20-]?[0-9])+ with 12 to 19 digits
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
        _luhn,
        "card|visa|credit|debit|payment",
        "",
    ),
    # \+[0-9][\x20().0-9-]+[0-9] with 9 to 15 digits
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda s: F.length(_digits(s)).between(9, 15),
        r"phone|tel\b|call|mobile|fax",
        "+",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        _remainder_97,
        "iban|account|bank",
        "",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda s: F.lit(True),
        r"\bssn\b|social security|national id|tax id",
        "-",
        0.3,
    ),
)

#: Added to the score for a context word within so many characters before a span; spans below the least score don't count.
CONTEXT_SCORE, CONTEXT_LENGTH, LEAST_SCORE = 0.25, 40, 0.5


def _spans(text: Column, kind: Kind, found: Column) -> Column:
    """The confirmed spans among the matches of a kind.

    Splitting at the matches gives the stretches between them, so that places
    follow from adding up lengths, in code points.  The characters before a span
    are carried along, so that no match searches the text from its start.
    """
    between = F.split(text, kind.pattern, -1)
    both = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, s: F.struct(gap.alias("gap"), s.alias("s")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    last_part = lambda *parts: F.substring(F.concat(*parts), -CONTEXT_LENGTH, CONTEXT_LENGTH)

    def add(state: Column, x: Column) -> Column:
        first = state["at"] + F.length(x["gap"])
        last = first + F.length(x["s"])
        near = last_part(state["before"], x["gap"])
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), first.alias("start"), last.alias("end"), score.alias("score"))
        spans = F.when(kind.valid(x["s"]) & (score >= LEAST_SCORE), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(last.alias("at"), last_part(near, x["s"]).alias("before"), spans.alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(both, start, add, lambda state: state["spans"])).otherwise(start["spans"])


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "personal_data") -> DataFrame:
    """The rows with an array of the personal data in their text, by start and then by kind as listed in ``KINDS``.

    Each element has ``kind, start, end`` (code points from 0, end exclusive) and
    ``score``.  Spans of one kind don't overlap, those of different kinds may.
    A null or empty text has none.  A column that already has the new name is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    matches = {k.name: f"__{k.name}" for k in KINDS}
    rows = docs.withColumns(
        {matches[k.name]: F.when(text.contains(k.needs), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")) for k in KINDS}
    )
    found = F.concat(*(_spans(text, k, F.col(matches[k.name])) for k in KINDS))
    order = F.array(*(F.lit(k.name) for k in KINDS))
    keyed = F.transform(found, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s.alias("span")))
    return rows.withColumn(spans_column, F.transform(F.array_sort(keyed), lambda k: k["span"])).drop(*matches.values())


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with each piece of personal data replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first one counts.

    Null texts stay null, texts without personal data as they are.
    """
    spans, text = F.col("__personal_data"), F.col(text_column)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(before, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), parts.alias("parts")))

    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, end)).otherwise(text)
    return find_personal_data(docs, text_column, "__personal_data").withColumn(text_column, masked).drop("__personal_data")
