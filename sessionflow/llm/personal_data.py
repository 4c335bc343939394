"""Personal data in texts, with DataFrame functions only.

Regular expressions propose spans. Checks of the digits confirm them: Luhn for payment
cards, mod 97 for bank accounts, ranges for addresses. A word nearby that speaks of such
data ("card", "account") raises a span's score. Shapes too common to report on their own,
such as national identity numbers, are kept only with such a word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sources.tables import read_table

#: Stands around each proposed span while a text is cut; occurs in no pattern.
MARK, MARK_IN_TEXT = "\x01", "\x02"
CONTEXT_CHARACTERS = 40
LEAST_SCORE = 0.5
BLOCK = 256
SPAN = "struct<start: int, end: int, score: double>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"


@dataclass(frozen=True)
class Kind:
    """A kind of data: its pattern, the check of a proposed span, its score and words nearby that add 0.3."""

    name: str
    pattern: str
    check: str
    score: float
    context: str


DIGITS = "regexp_replace(hit, '[^0-9]', '')"
LUHN = f"""aggregate(transform(split(reverse({DIGITS}), ''), (c, i) -> if(i % 2 = 0, int(c), int(c) * 2 - if(c > '4', 9, 0))),
    0, (total, x) -> total + x) % 10 = 0"""
ACCOUNT = "replace(hit, ' ', '')"
MOD_97 = f"""aggregate(split(concat(substr({ACCOUNT}, 5), left({ACCOUNT}, 4)), ''), 0,
    (rest, c) -> if(c >= 'A', rest * 100 + ascii(c) - 55, rest * 10 + ascii(c) - 48) % 97) = 1"""

#: Characters of a bank account, without spaces, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in ACCOUNT_LENGTHS.items())


def from_start(characters: str) -> str:
    """Lets a match begin only where a run of ``characters`` does, or where the last match ended.

    Where a run's start doesn't match, no later place in it does; trying each takes the square of its length.
    """
    return rf"(?:\G|(?<![{characters}]))"


#: Possessive repeats match the same spans as greedy ones here, without a stack frame per repeat.
KINDS = (
    Kind("email", from_start("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.7, "mail|contact|write to"),
    Kind("ip", from_start("0-9") + r"[0-9]++(?:\.[0-9]++){3}", r"hit rlike '^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.|$)){4}$'", 0.5, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({DIGITS}) between 16 and 19 and {LUHN}", 0.7, "card|visa|master|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) between 8 and 15", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNTS})\b", MOD_97, 0.8, "iban|account|bank|transfer"),
    Kind("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "true", 0.3, "ssn|social security|identity|national"),
)
#: The first kinds of the list, whose confirmed spans are reported whatever stands nearby.
COMMON = 4


def spans_sql(kind: Kind) -> str:
    """SQL for the ``start, end`` (in characters) and ``score`` of each span of ``kind`` in ``text``.

    The text is cut before and after each match: every second piece is a match, and the
    pieces' lengths give the places. A word nearby also speaks for a confirmed span that
    closely follows one it speaks for, as in a list. Spans are gathered for ``BLOCK`` pieces
    at a time, as an array is copied whenever it grows.
    """
    near = f"""(state.last.score > {kind.score}D and state.at - state.last.end <= {CONTEXT_CHARACTERS}
        or lower(state.before) rlike '{kind.context}')"""
    span = f"named_struct('start', state.at, 'end', state.at + length(hit), 'score', {kind.score}D + if({near}, 0.3D, 0D))"
    found = f"if(state.is_hit and {kind.check}, {span}, null)"
    step = f"""(state, hit) -> transform(array({found}), new -> named_struct(
        'at', state.at + length(hit),
        'is_hit', not state.is_hit,
        'before', right(if(length(hit) < {CONTEXT_CHARACTERS}, concat(state.before, hit), hit), {CONTEXT_CHARACTERS}),
        'last', coalesce(new, state.last),
        'spans', if(new.score >= {LEAST_SCORE}D, concat(state.spans, array(new)), state.spans)))[0]"""
    state = lambda spans, of: f"named_struct('at', {of}.at, 'is_hit', {of}.is_hit, 'before', {of}.before, 'last', {of}.last, 'spans', {spans})"
    begin = f"named_struct('at', 0, 'is_hit', false, 'before', '', 'last', cast(null as {SPAN}), 'spans', {NO_SPANS})"
    return f"""transform(array(split(regexp_replace(text, r'{kind.pattern}', '{MARK}$0{MARK}'), '{MARK}', -1)), pieces -> aggregate(
        sequence(0, size(pieces) div {BLOCK}), {begin},
        (all, block) -> aggregate(slice(pieces, block * {BLOCK} + 1, {BLOCK}), {state(NO_SPANS, 'all')}, {step},
            part -> {state('concat(all.spans, part.spans)', 'part')}),
        all -> all.spans))[0]"""


def find_personal_data(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with an array of spans for each kind, named by it; null texts are empty."""
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in {kind.name for kind in KINDS}]
    text = F.coalesce("text", F.lit(""))
    text = F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, MARK_IN_TEXT)).otherwise(text)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), text.alias("text"))
    found = F.struct(*[F.expr(spans_sql(kind)).alias(kind.name) for kind in KINDS])
    return rows.select("row", F.inline(F.array(found))).select("row.*", *[kind.name for kind in KINDS])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, as counts, a digest of the common kinds and a list."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    count = lambda name: F.size(name).cast("long").alias(f"n_{name}")

    def listed(kinds: tuple[Kind, ...]) -> Column:
        spans = [F.expr(f"transform({kind.name}, x -> concat_ws(':', '{kind.name}', x.start, x.end))") for kind in kinds]
        return F.array_join(F.concat(*spans), ",")

    return found.select(
        "doc_id", *[count(kind.name) for kind in KINDS[:COMMON]],
        F.sha2(listed(KINDS[:COMMON]), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
    )
