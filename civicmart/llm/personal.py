"""Personal data found by weak supervision, with built-in functions only.

Patterns propose candidate spans. Four labelers vote on each one (+1 personal data, -1 not, 0
no opinion): its shape (check digits, number ranges), a gazetteer (known endings, dialling
codes, card issuers, given names), the words before it, and its edges. Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is without labelled data;
its posteriors then train a small naive Bayes classifier over votes, kind and length.

Spans of the base kinds (email, ip, card, phone) that pass their own checks are always
reported; the classifier adds spans among the other candidates. The model is fitted on counts
per feature combination, at most a few thousand rows whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.spans import digits, joined, matches, passes_luhn
from civicmart.session import checkpoint_root

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "id_number", "iban", "local_phone", "person")

# Repeats are possessive where nothing after them could match less, and a match starts where a
# run of its characters starts or the last match ended, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "person": r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?)\.?\x20\p{Lu}\p{Ll}{1,20}(?:\x20\p{Lu}\p{Ll}{1,20})?",
}

# Words that speak for and against personal data when they stand just before a span.
CUES = r"(?i)\b(?:e-?mail|mail|phone|tel|call|mobile|fax|card|visa|account|iban|ssn|address|contact|name|ip|host|born)\b[^\n]{0,12}$"
DOUBTS = r"(?i)\b(?:version|license|section|chapter|page|figure|isbn|issn|table|release|build|model)\b[^\n]{0,12}$"

# Gazetteer: common top-level domains, frequent given names in English, French, German and
# Spanish, and issuer digits of payment cards.
ENDINGS = """
    com org net edu gov mil int info biz io ai app dev co me tv eu uk us ca au nz ie de at ch fr be lu nl es pt it mx ar cl pe
    br dk se no fi is pl cz sk hu ro bg gr tr ru ua il in pk cn hk tw jp kr sg my th vn id ph za ng ke eg ma
""".split()
NAMES = """
    Alexander Alice Amelia Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Benjamin Brigitte Camille Carlos Carmen Catherine
    Charles Charlotte Chloe Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Dominique Donald Dorothy Edward
    Elena Elizabeth Emily Emma Eva Fernando Florian Francisco Franck Franz Frank Gabriel George Gerhard Hannah Hans Heinz Helen Helga
    Henry Ingrid Isabel Isabelle Jacques James Javier Jean Jennifer Jessica Johannes John Jonas Jorge Jose Joseph Juan Julia Julie
    Julien Karen Karin Karl Katharina Kevin Klaus Laura Leon Linda Lisa Louis Louise Lucas Lucia Luis Manfred Manuel Margaret Maria
    Marie Mario Mark Markus Martin Martina Mary Matthew Maximilian Michael Michel Miguel Monika Nancy Nathalie Nicolas Nicole Olivia
    Olivier Pablo Pascal Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rafael Rebecca Renate Richard Robert Rosa Ruth Sabine
    Samuel Sandra Sara Sarah Sebastian Simon Sofia Sophie Stefan Stephanie Stephen Steven Susan Susanne Sylvie Teresa Thomas Ursula
    Valentina Victor Virginie Werner William Wolfgang Yves
""".split()
DOMAIN_ENDINGS = rf"(?i)\.(?:{'|'.join(ENDINGS)})$"
GIVEN_NAMES = rf"\b(?:{'|'.join(NAMES)})\b"
CARD_ISSUERS = r"^(?:3[4-7]|4|5[1-5]|6)"

LABELERS = ("shape", "gazetteer", "context", "edges")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _valid(kind: str, found: Column) -> Column:
    n = F.length(digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"\A(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return F.when(n.between(12, 19), passes_luhn(digits(found))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _candidates(kind: str, text: Column) -> Column:
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "person": F.lit(True)}
    known = {
        "email": lambda s: s["found"].rlike(DOMAIN_ENDINGS),
        "card": lambda s: s["found"].rlike(CARD_ISSUERS),
        "person": lambda s: s["found"].rlike(GIVEN_NAMES),
    }.get(kind, lambda s: F.lit(False))

    def judged(s: Column) -> Column:
        valid = _valid(kind, s["found"])
        return F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["stop"].alias("stop"),
            valid.alias("valid"),
            F.concat_ws(
                ",",
                F.lit(kind),
                _vote(valid, ~valid),
                _vote(known(s), F.lit(False)),
                _vote(s["before"].rlike(CUES), s["before"].rlike(DOUBTS)),
                _vote(~s["before"].rlike(r"[\p{L}\p{N}]\z") & ~s["after"].rlike(r"[\p{L}\p{N}]"), F.lit(True)),
                F.least(F.floor((s["stop"] - s["start"]) / 4), F.lit(6)),
            ).alias("features"),
        )

    found = matches(text, PATTERNS[kind], needs.get(kind, text.rlike("[0-9]{2}|[0-9][. -]")))
    if kind == "card":  # page numbers and years are no candidates
        found = F.filter(found, lambda s: F.length(digits(s["found"])).between(12, 19))
    return F.transform(found, judged)


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `candidates`: all proposed spans and the labelers' votes on them."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("candidates", F.concat(*[_candidates(kind, body) for kind in KINDS]))


def estimate(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    Each labeler has one rate of correct votes per class; shares start from the votes' sum.
    """
    belief = {v: min(max(0.5 + 0.2 * sum(v), 0.05), 0.95) for v in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        share = (sum(n * belief[v] for v, n in counts.items()) + 1) / (total + 2)
        rate: list[dict] = []
        for i in range(len(LABELERS)):
            seen = {c: defaultdict(lambda: 1.0) for c in (0, 1)}
            for v, n in counts.items():
                seen[1][v[i]] += n * belief[v]
                seen[0][v[i]] += n * (1 - belief[v])
            rate.append({c: {x: seen[c][x] / sum(seen[c][y] for y in (-1, 0, 1)) for x in (-1, 0, 1)} for c in (0, 1)})
        for v in belief:
            odds = math.log(share / (1 - share)) + sum(math.log(r[1][x] / r[0][x]) for r, x in zip(rate, v))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit(found: DataFrame, threshold: float = 0.5) -> list[str]:
    """The feature combinations that the trained classifier calls personal data."""
    rows = found.select(F.explode("candidates.features").alias("features")).groupBy("features").count().collect()
    cells = {tuple(r["features"].split(",")): r["count"] for r in rows}
    votes: dict[tuple, int] = defaultdict(int)
    for cell, n in cells.items():
        votes[tuple(map(int, cell[1:5]))] += n
    belief = estimate(votes) if votes else {}
    soft = {cell: belief[tuple(map(int, cell[1:5]))] for cell in cells}
    weight = {c: sum(n * (soft[x] if c else 1 - soft[x]) for x, n in cells.items()) + 1 for c in (0, 1)}
    seen = {c: defaultdict(lambda: 1.0) for c in (0, 1)}
    for cell, n in cells.items():
        for i, value in enumerate(cell):
            seen[1][i, value] += n * soft[cell]
            seen[0][i, value] += n * (1 - soft[cell])
    accepted = []
    for cell in cells:
        odds = math.log(weight[1] / weight[0]) + sum(
            math.log(seen[1][i, v] / weight[1]) - math.log(seen[0][i, v] / weight[0]) for i, v in enumerate(cell)
        )
        if 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))) >= threshold:
            accepted.append(",".join(cell))
    return sorted(accepted)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with `base_spans` and `added_spans` (kind, start, stop).

    Null and empty texts have no spans. Added spans never overlap a base span. The candidates
    are checkpointed, so that texts are read once for fitting and labelling.
    """
    checkpoint_root(docs.sparkSession)
    found = candidates(docs, text).drop(text).checkpoint(eager=True)
    accepted = fit(found)
    base = F.filter("candidates", lambda s: s["kind"].isin(*BASE) & s["valid"])
    free = lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    return (
        found.withColumn("base_spans", base)
        .withColumn("added_spans", F.filter("candidates", lambda s: s["features"].isin(accepted) & ~(s["kind"].isin(*BASE) & s["valid"]) & free(s)))
        .drop("candidates")
    )


def digest(found: DataFrame) -> DataFrame:
    """Counts per base kind, the hash of the base spans' positions, and all spans as text."""
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(joined(F.col("base_spans"), KINDS), 256).alias("base_sha256"),
        joined(F.concat("base_spans", "added_spans"), KINDS).alias("spans"),
    )
