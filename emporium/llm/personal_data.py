"""Personal data in texts: exact patterns, and weak signals weighed against each other.

Four patterns (e-mail address, IPv4 address, card number, phone number) are
certain. Other spans may be identifiers too: passwords and access tokens,
social security and bank account numbers, phone numbers without a country
code. Two labelers propose them: one knows their shapes, one takes what
follows a word that announces an identifier. All labelers then vote on each:
the shape of the span, a gazetteer of words before it, and the characters
next to it. Expectation-maximisation estimates from
agreement alone how reliable each labeler is; the votes, so weighed, then
train the classifier that decides about each span.

Everything runs as DataFrame expressions. Offsets follow from the lengths of
the stretches between matches, added up per document in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.llm.common import stored, texts

#: The certain kinds, in the order in which spans at one place are listed. A
#: match starts where a run of its characters starts or where the last match
#: ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Shapes of identifiers: long hexadecimal strings, long numbers, phone numbers in groups, social
#: security numbers, bank accounts (IBAN), and long tokens of letters with digits.
CANDIDATE = (
    r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{24,}+|[0-9]{9,}+|\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
    r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    r"|(?<![_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])"
)
_ANNOUNCING = "token|secret|passw|key|login|account|konto|cuenta|compte|iban|card|karte|tarjeta|carte|phone|tel|mobile|ssn|passport|id"
#: Words that announce an identifier, looked for before a candidate.
GAZETTEER = rf"(?i)({_ANNOUNCING})[a-z]{{0,8}}\W{{0,5}}$"
#: Such a word with the sign that assigns a value, and a value with a digit after it.
_ASSIGNING = rf"\b(?i:{_ANNOUNCING})[a-z]{{0,8}}\x20?[:=#]\x20?[\"']?"
ANNOUNCED = _ASSIGNING + r"(?=[^\s0-9]{0,40}[0-9])[^\s\"'<>,;()]{3,63}[^\s\"'<>,;().!?:]"
#: The labelers that vote on candidates; each sees the span or what is around it.
LABELERS = ("shape", "gazetteer", "assigned", "quoted", "mixed")
_AROUND = 24
#: Complete identifiers: keys in hexadecimal, card numbers, grouped numbers, bank accounts.
_WELL_FORMED = r"^(?:[0-9A-Fa-f]{32,}|[0-9]{16}|\(?[0-9]{3}\)?[ -][0-9]{2,3}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,36})$"


def _valid(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    parts_fit = F.forall(F.split(hit, r"\."), lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.when(F.ltrim(p, F.lit("0")) == "", 0).otherwise(256)) <= 255)
    return (
        F.when(kind == "ip", parts_fit)
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _pieces(kind: str, pattern: str, needs: Column) -> Column:
    """Matches of a pattern, each with the length and end of the stretch before it."""
    text = F.col("text")
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.split(text, pattern, -1).alias("gap"))
    rows = F.transform(zipped, lambda z: F.struct(F.lit(kind).alias("kind"), z["hit"].alias("hit"), F.char_length(z["gap"]).alias("skip"), F.right(z["gap"], F.lit(_AROUND)).alias("before")))
    return F.when(needs, rows)


def find_spans(docs: DataFrame) -> DataFrame:
    """One row per document and match: ``row``, ``doc_id``, ``kind``, ``start``, ``end`` (code points, end exclusive), ``hit``, ``before``.

    Kinds are those of ``PATTERNS`` and ``candidate``; a candidate that two
    labelers propose is there twice. A document without any match has one row
    with a null kind.
    """
    has_digit = F.col("text").rlike("[0-9]")
    found = [
        _pieces("email", PATTERNS["email"], F.contains("text", F.lit("@"))),
        _pieces("ip", PATTERNS["ip"], has_digit),
        _pieces("card", PATTERNS["card"], has_digit),
        _pieces("phone", PATTERNS["phone"], F.contains("text", F.lit("+"))),
        _pieces("candidate", CANDIDATE, has_digit),
        _pieces("announced", ANNOUNCED, has_digit & F.col("text").rlike("[:=#]")),
    ]
    nothing = F.array().cast("array<struct<kind:string,hit:string,skip:int,before:string>>")
    rows = (
        texts(docs)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", F.posexplode_outer(F.concat(*[F.coalesce(f, nothing) for f in found])).alias("nth", "m"))
        .select("row", "doc_id", "nth", "m.*")
        .where("nth is null or nth = 0 or hit is not null")
    )
    so_far = F.sum(F.col("skip") + F.coalesce(F.char_length("hit"), F.lit(0))).over(Window.partitionBy("row", "kind").orderBy("nth"))
    spans = rows.repartition("row").withColumn("end", so_far.cast("long")).withColumn("start", F.col("end") - F.char_length("hit"))
    ok = F.col("hit").isNotNull() & _valid(F.col("kind"), F.col("hit"))
    valid = spans.withColumn("kind", F.when(ok, F.col("kind")))
    # Of an announced value, the announcement belongs to what is before it.
    announced, sign = F.col("kind") == "announced", F.regexp_extract("hit", f"^{_ASSIGNING}", 0)
    return valid.select(
        "row",
        "doc_id",
        F.when(announced, "candidate").otherwise(F.col("kind")).alias("kind"),
        F.when(announced, F.col("start") + F.char_length(sign)).otherwise(F.col("start")).alias("start"),
        "end",
        F.when(announced, F.substr("hit", F.char_length(sign) + 1)).otherwise(F.col("hit")).alias("hit"),
        F.when(announced, F.right(F.concat("before", sign), F.lit(_AROUND))).otherwise(F.col("before")).alias("before"),
    )


def _votes(spans: DataFrame) -> DataFrame:
    """The labelers' votes (0 or 1) on candidate spans."""
    hit, before = F.col("hit"), F.col("before")
    return spans.select(
        "*",
        hit.rlike(_WELL_FORMED).cast("int").alias("shape"),
        before.rlike(GAZETTEER).cast("int").alias("gazetteer"),
        before.rlike(r"[=:]\s*[\"']?$").cast("int").alias("assigned"),
        before.rlike(r"[\"'(<]$").cast("int").alias("quoted"),
        (hit.rlike("[0-9]") & hit.rlike("[A-Za-z]")).cast("int").alias("mixed"),
    )


def _agreement(sums: dict[str, float], prior: float, of: str) -> Column:
    """Probability of a vote pattern if the span is (or isn't) an identifier."""
    chance = F.lit(prior)
    for labeler in LABELERS:
        p = sums[f"{labeler}_{of}"]
        chance = chance * F.when(F.col(labeler) == 1, p).otherwise(1 - p)
    return chance


def estimate_reliability(patterns: DataFrame, rounds: int = 25) -> tuple[dict[str, float], float]:
    """How often each labeler votes for identifiers and for other spans, and the share of identifiers.

    ``patterns`` has a row for each combination of votes with its count ``n``:
    at most two to the power of the number of labelers, however many spans.
    """
    chances = {f"{x}_{of}": p for x in LABELERS for of, p in (("yes", 0.7), ("no", 0.2))}
    share = 0.5
    for _ in range(rounds):
        yes, no = _agreement(chances, share, "yes"), _agreement(chances, 1 - share, "no")
        weight = patterns.withColumn("yes", F.col("n") * yes / (yes + no)).withColumn("no", F.col("n") - F.col("yes"))
        sums = [F.sum(F.col(x) * F.col(of)).alias(f"{x}_{of}") for x in LABELERS for of in ("yes", "no")]
        total = weight.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), *sums).first()
        if total.yes is None:
            break
        new = {f"{x}_{of}": (total[f"{x}_{of}"] + 1) / (total[of] + 2) for x in LABELERS for of in ("yes", "no")}
        new_share = (total.yes + 1) / (total.yes + total.no + 2)
        done = max(abs(new[k] - chances[k]) for k in new) < 1e-4
        chances, share = new, new_share
        if done:
            break
    return chances, share


#: What the span classifier looks at, besides the votes: coarse features with few values each.
_FEATURES = {
    "size": "least(length(hit) div 4, 12)",
    "grouped": "cast(hit rlike '[ -]' as int)",
    "letters": "cast(length(regexp_replace(hit, '[0-9]', '')) * 4 / length(hit) as int)",
    "joined": "cast(before rlike '[A-Za-z]\\\\s?$' as int)",
}


def _span_classifier(votes: DataFrame, chances: dict[str, float], share: float) -> Column:
    """Naive Bayes over span features, trained on the weighed votes; gives the log-odds of an identifier."""
    yes, no = _agreement(chances, share, "yes"), _agreement(chances, 1 - share, "no")
    soft = votes.withColumn("yes", yes / (yes + no))
    features = F.array(*[F.concat(F.lit(f"{name}="), F.expr(sql).cast("string")) for name, sql in _FEATURES.items()])
    counts = soft.select("yes", F.explode(features).alias("value")).groupBy("value").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect()
    score = F.log(yes / no)
    if counts:
        all_yes, all_no = (sum(c[k] for c in counts) / len(_FEATURES) for k in ("yes", "no"))
        weight = F.create_map(*[F.lit(x) for c in counts for x in (c["value"], _log_ratio(c["yes"], all_yes, c["no"], all_no))])
        score = score + F.aggregate(features, F.lit(0.0), lambda total, v: total + F.coalesce(weight[v], F.lit(0.0)))
    return score


def _log_ratio(yes: float, all_yes: float, no: float, all_no: float) -> float:
    from math import log

    return log((yes + 1) / (all_yes + 2)) - log((no + 1) / (all_no + 2))


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (start, rank, kind, end) in order. Certain spans always count; a candidate
    counts as kind ``identifier`` if the classifier finds it likelier than not
    and no certain span overlaps it; of those within each other, the widest. Null and empty texts have no spans;
    further columns are ignored.
    """
    spans = stored(find_spans(docs), "spans")
    votes = _votes(spans.where("kind = 'candidate'"))
    patterns = stored(votes.groupBy(*LABELERS).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "votes")
    likely = _span_classifier(votes, *estimate_reliability(patterns)) > 0
    judged = _votes(spans).withColumn("kind", F.when(F.col("kind") != "candidate", F.col("kind")).when((F.col("kind") == "candidate") & likely, F.lit("identifier")))
    rank = F.array_position(F.array(*[F.lit(k) for k in (*PATTERNS, "identifier")]), F.col("kind"))
    # An identifier is hidden by a certain span that reaches into it from before or starts inside it.
    certain = F.col("kind") != "identifier"
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"))
    reach = F.max(F.when(certain, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.min(F.when(certain, F.col("start"))).over(by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    hidden = (F.col("kind") == "identifier") & ((F.coalesce(reach, F.lit(-1)) > F.col("start")) | (F.coalesce(ahead, F.col("end")) < F.col("end")))
    wider = F.max(F.when(~certain, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    hidden = hidden | (~certain & (F.coalesce(wider, F.lit(-1)) >= F.col("end")))
    shown = judged.withColumn("hidden", hidden)
    span = F.when(F.col("kind").isNotNull() & ~F.coalesce("hidden", F.lit(False)), F.struct("start", rank.alias("rank"), "kind", "end"))
    return shown.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def span_report(found: DataFrame) -> DataFrame:
    """Counts per certain kind, a digest of the certain spans and the list of all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["kind"] != "identifier")
    counts = [number(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
