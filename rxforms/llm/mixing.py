"""Mix documents to target shares of several traits at once.

Tokens are summed by the combinations of the traits' values, and those sums
are raked (iterative proportional fitting) until each trait has its target
shares. Documents are then drawn with the probabilities that this gives for a
sample of the wanted size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforms.llm.lineage import settled

CELLS_PER_TASK = 1_000_000
ROUNDS_PER_STEP = 4


def tempered_shares(cells: DataFrame, trait: str, power: float) -> DataFrame:
    """Target shares ``(value, share)`` in proportion to each value's tokens to a power; under 1, rare values gain."""
    totals = cells.groupBy(F.col(trait).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    whole = totals.agg(F.sum("part").alias("whole"))
    return totals.join(F.broadcast(whole)).select("value", (F.col("part") / F.col("whole")).alias("share"))


def token_cells(docs: DataFrame, traits: Mapping[str, Column], tokens: Column) -> DataFrame:
    """Tokens by combination of the traits' values; sums within tasks come first, so a common value costs no more."""
    return docs.groupBy(*[c.alias(n) for n, c in traits.items()]).agg(F.sum(tokens).alias("tokens"))


def raked_weights(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = 12) -> DataFrame:
    """``cells`` with the ``weight`` by which to multiply their tokens.

    Each round scales every trait's values to their target shares in turn. A
    value without a target gets weight 0. Cells are few beside documents: a
    task takes up to ``CELLS_PER_TASK``, and one task needs no shuffle between
    steps. Lineage is cut every few rounds.
    """
    weighted = cells.where(F.col("tokens") > 0).withColumn("weight", F.lit(1.0))
    shares = {trait: f"_share_{i}" for i, trait in enumerate(targets)}
    for trait, share in shares.items():
        target = targets[trait].select(F.col("value").alias("_value"), F.col("share").alias(share))
        weighted = weighted.join(target, F.col(trait).eqNullSafe(F.col("_value")), "left").drop("_value")
    weighted = settled(weighted)
    tasks = weighted.count() // CELLS_PER_TASK + 1
    for done in range(0, rounds, ROUNDS_PER_STEP):
        weighted = weighted.coalesce(tasks)
        for _ in range(done, min(rounds, done + ROUNDS_PER_STEP)):
            for trait, share in shares.items():
                mass = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(trait))
                scaled = F.col("weight") * F.col(share) / F.nullif(mass, F.lit(0.0))
                weighted = weighted.withColumn("weight", F.coalesce(scaled, F.lit(0.0)))
        weighted = settled(weighted)
    return weighted.drop(*shares.values())


def draw_probabilities(weighted: DataFrame, share: float) -> DataFrame:
    """``weighted`` with the ``probability`` that draws about ``share`` of all tokens.

    Probabilities are the weights times one factor, and 1 at most. A value so
    rare that even all of its documents miss its target has them all drawn, and
    the rest make up for it; :func:`missed_targets` says by how much. The factor
    comes from sums over weights that differ by under 1 %, a few thousand at
    most, however many cells there are.
    """
    step = F.floor(F.log("weight") * 100)
    sums = weighted.where("weight > 0").groupBy(step.alias("step")).agg(
        F.max("weight").alias("weight"), F.sum("tokens").alias("tokens"), F.sum(F.col("weight") * F.col("tokens")).alias("mass")
    )
    factor = 0.0
    rows = sorted(sums.collect(), key=lambda row: -row["weight"])
    left, wanted = sum(row["mass"] for row in rows), share * sum(row["tokens"] for row in rows)
    for row in rows:
        factor = wanted / left
        if factor * row["weight"] <= 1:
            break
        left, wanted = left - row["mass"], wanted - row["tokens"]
        if left <= 0 or wanted <= 0:
            factor = 1 / row["weight"]
            break
    return weighted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * factor))


def missed_targets(drawn: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Per trait and value, its ``target`` share of the tokens and the ``expected`` share of the sample.

    ``drawn`` is the result of :func:`draw_probabilities`.
    """
    reports = []
    for trait, target in targets.items():
        sums = drawn.groupBy(F.col(trait).alias("_value")).agg(F.sum(F.col("tokens") * F.col("probability")).alias("mass"))
        whole = sums.agg(F.sum("mass").alias("whole"))
        found = target.join(sums, F.col("value").eqNullSafe(F.col("_value")), "left").join(F.broadcast(whole))
        expected = F.coalesce(F.col("mass") / F.nullif("whole", F.lit(0.0)), F.lit(0.0))
        reports.append(found.select(F.lit(trait).alias("trait"), F.col("value").cast("string").alias("value"), F.col("share").alias("target"), expected.alias("expected")))
    return reduce(DataFrame.unionByName, reports)


def draw_mix(docs: DataFrame, traits: Mapping[str, Column], drawn: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The drawn documents, with the ``probability`` that each had.

    The draw is a hash of the key and ``seed``: a rerun draws the same rows, and
    rows with one key are drawn together. An existing column called
    ``probability`` is replaced.
    """
    docs = docs.drop("probability")
    names = {n: f"_trait_{i}" for i, n in enumerate(traits)}
    scaled = drawn.where("probability > 0").select(*[F.col(n).alias(a) for n, a in names.items()], "probability")
    # Generated columns keep the planner from weighing every case of a trait's expression in the join.
    docs = docs.select("*", F.inline(F.array(F.struct(*[traits[n].alias(f"{a}_own") for n, a in names.items()]))))
    matches = reduce(lambda a, b: a & b, [F.col(f"{a}_own").eqNullSafe(F.col(a)) for a in names.values()])
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return docs.join(scaled, matches).where(chance < F.col("probability")).drop(*names.values(), *[f"{a}_own" for a in names.values()])


#: Topics by phrases that mark them, the first match counts; other texts are "general".
TOPIC_PHRASES = {
    "legal": ("icense", "rights reserved", "Copyright", "copyright"),
    "contact": ("@", " +1 ", "phone"),
    "technical": ("token =", "http", "password"),
    "listing": (" | ",),
}


def phrase_topic(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPIC_PHRASES) -> Column:
    """The first topic with a phrase in the text; a null text is "general"."""
    topic = F.lit("general")
    for name, phrases in reversed(topics.items()):
        found = reduce(lambda a, b: a | b, [F.contains(text, F.lit(p)) for p in phrases])
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def mix_documents(docs: DataFrame, powers: Mapping[str, float], share: float = 0.5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Draw ``share`` of all words so that sources, languages and topics have tempered shares of them.

    ``powers`` maps ``source``, ``lang`` or ``topic`` to the power for
    :func:`tempered_shares`. Documents without a word are never drawn. A null
    source or language is a value of its own.
    """
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": phrase_topic(F.col(text))}
    traits = {n: columns[n] for n in powers}
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("double")
    cells = settled(token_cells(docs, traits, words))
    targets = {n: tempered_shares(cells, n, p) for n, p in powers.items()}
    drawn = draw_mix(docs, traits, draw_probabilities(raked_weights(cells, targets), share), key)
    return drawn.where(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r")) != "")
