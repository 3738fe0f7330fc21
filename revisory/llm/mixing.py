"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions alone.

All documents of a source have the same expected number of copies: its target over its size.
The whole part is certain, and the fractions are settled in duels (Deville and Tillé, 1998): two
documents move expected words between them at random until one of them is whole. A duel keeps
each document's expectation and their joint words, so a source misses its target by less than one
document, where independent draws would miss it by the square root of their number.

The duels form a tree. Each node folds a few dozen documents and hands its one unsettled document
to its parent, so a source of any size is spread over the cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.llm.corpus import max_rows_per_key, text_or_empty, split_words
from revisory.operators.ordering import with_sequence_columns, with_position
from revisory.operators.skew import HotKeys, find_hot_keys, salted_join
from revisory.session import materialize


@dataclass(frozen=True)
class MixRecipe:
    """What a mix should hold. Sizes are in words.

    ``weights`` gives each source its weight by name, and zero to those it does not name. As a
    sequence, it is dealt in turn to the sources in code-point order with null last. The sources
    share ``volume`` times the size of the corpus. None gets more than ``max_copies`` times its own
    size; the excess goes to the others by weight. ``fan_in`` is the width of the tree of duels.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0:
            raise ValueError("A mix needs weights and a volume that are not negative")
        if self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("max_copies must be at least 1, and fan_in at least 2")


class CorpusMix:
    """How often each document is taken. Creating it reads the texts once and holds the duels.

    A null source is a source of its own. Null and wordless texts have size zero and are never
    taken. Every row is a document, whether it is repeated or its id is null. The outcome depends
    on the rows and the seed alone, not on their order or partitioning. Further columns play no
    part, and an empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        recipe: MixRecipe,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ):
        text = text_or_empty(text_column)
        self._docs = docs
        self._names = id_column, source_column
        # Structs are equal even where their fields are null.
        self._key = F.struct(
            F.col(id_column).alias("id"),
            F.struct(F.col(source_column).cast("string").alias("name")).alias("source"),
            F.xxhash64(text).alias("text_hash"),
        ).alias("key")
        size = F.size(split_words(text)).cast("long").alias("size")
        sized = materialize(docs.select(self._key, size, _serial_column()))
        repeats = max_rows_per_key(sized, "key")
        self._repeated = find_hot_keys(sized, ["key"], repeats) if repeats > 1 else None
        self._copies = _sample_copy_counts(
            _number_duplicate_keys(sized, self._repeated), recipe
        )

    def plan(self) -> DataFrame:
        """Per row: id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``."""
        id_column, source_column = self._names
        return self._copies.select(
            F.col("key.id").alias(id_column),
            F.col("source.name").alias(source_column),
            *("size", "source_size", "target", "copies"),
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """The input rows with all their columns, each as often as it is taken."""
        rows = self._docs.select(
            self._key, F.struct("*").alias("row"), _serial_column()
        )
        taken = self._copies.filter("copies > 0").select("key", "copies")
        return (
            _number_duplicate_keys(rows, self._repeated)
            .join(taken.hint("shuffle_hash"), "key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*")
        )


def with_source_targets(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add the ``target`` to each ``source`` of a given ``source_size``.

    Targets are weights times one common level, which rises until no further source reaches its
    limit. Each step is one aggregate, so there may be any number of sources.
    """
    if isinstance(recipe.weights, Mapping):
        named = (
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in recipe.weights.items()
        )
        weight = F.coalesce(*named, F.lit(0.0))
        sources = materialize(sources)
    else:
        turn = ((F.col("position") - 1) % len(recipe.weights)).cast("int")
        weight = F.get(F.lit([float(each) for each in recipe.weights]), turn)
        sources = with_position(sources, [F.asc_nulls_last("source.name")])
    limit = F.col("source_size") * recipe.max_copies
    level, full_before = 0.0, None
    while True:
        is_full = weight * level >= limit
        full, unshared, open_weight = sources.agg(
            F.count_if(is_full),
            F.sum("source_size") * recipe.volume
            - F.sum(F.when(is_full, limit).otherwise(0)),
            F.sum(F.when(~is_full, weight.cast("decimal(28,12)"))),
        ).first()
        if full == full_before or not open_weight:
            return sources.withColumn("target", F.least(weight * level, limit)).drop(
                "position"
            )
        level = max(level, unshared / float(open_weight))
        full_before = full


def pivotal_sample(entrants: DataFrame, leaves: int, fan_in: int) -> DataFrame:
    """The ``serial`` of every entrant whose fraction is rounded up.

    Each row has a ``source``, its ``node`` among at most ``leaves`` leaves of that source's tree,
    and an ``entrant`` of a ``size``, a random ``draw``, a ``serial`` and the expected ``mass``.
    The largest of a node duel first, since they need the most opponents to become whole. The last
    one left of a source is rounded to whichever is nearer the target.
    """
    winners = []
    for height in count():
        nodes = entrants.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("entrant"), asc=False).alias("field")
        )
        fought = materialize(
            nodes.select(
                "source",
                "node",
                _run_pivotal_steps(F.col("field"), height).alias("outcome"),
            )
        )
        winners.append(fought.select(F.explode("outcome.winners").alias("serial")))
        entrants = fought.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.entrant"
        )
        if leaves <= fan_in**height:
            break
    rounded_up = entrants.filter("2 * entrant.mass >= entrant.size").select(
        "entrant.serial"
    )
    return reduce(DataFrame.union, winners, rounded_up)


def _run_pivotal_steps(field: Column, height: int) -> Column:
    """Let the entrants duel in turn. Gives the ``winners`` and the unsettled ``entrant``."""

    def outcome(entrant: Column, winners: Column) -> Column:
        return F.struct(entrant.alias("entrant"), winners.alias("winners"))

    def duel(state: Column, challenger: Column) -> Column:
        holder = state["entrant"]
        winners = state["winners"]
        mass = holder["mass"] + challenger["mass"]

        def transfer(gainer: Column, loser: Column) -> Column:
            gainer_is_full = outcome(
                loser.withField("mass", mass - gainer["size"]),
                F.array_append(winners, gainer["serial"]),
            )
            loser_is_empty = outcome(gainer.withField("mass", mass), winners)
            return F.when(mass >= gainer["size"], gainer_is_full).otherwise(
                loser_is_empty
            )

        gain = F.least(holder["size"] - holder["mass"], challenger["mass"])
        loss = F.least(challenger["size"] - challenger["mass"], holder["mass"])
        uniform = F.xxhash64(challenger["draw"], F.lit(height)) / 2.0**64 + 0.5
        holder_gains = uniform * (gain + loss) < loss
        return F.when(holder_gains, transfer(holder, challenger)).otherwise(
            transfer(challenger, holder)
        )

    start = outcome(field[0], F.array().cast("array<long>"))
    return F.aggregate(F.slice(field, 2, F.size(field)), start, duel)


def _sample_copy_counts(sized: DataFrame, recipe: MixRecipe) -> DataFrame:
    rows = sized.withColumn("source", F.col("key.source"))
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = materialize(with_source_targets(sources, recipe))
    largest = sources.agg(F.max("documents")).first()[0] or 0
    rows = salted_join(
        rows, sources, ["source"], hot=find_hot_keys(rows, ["source"], largest)
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    mass = (rate - F.floor(rate)) * F.col("size")
    draw = F.xxhash64("key", F.lit(recipe.seed))
    entrants = rows.filter(mass > 0).select(
        "source",
        F.pmod(draw, F.ceil(F.col("documents") / recipe.fan_in)).alias("node"),
        F.struct("size", draw.alias("draw"), "serial", mass.alias("mass")).alias(
            "entrant"
        ),
    )
    winners = pivotal_sample(entrants, -(-largest // recipe.fan_in), recipe.fan_in)
    extra = winners.withColumn("extra", F.lit(1)).hint("shuffle_hash")
    return rows.join(extra, "serial", "left").withColumn(
        "copies", F.floor(rate) + F.coalesce("extra", F.lit(0))
    )


def _serial_column() -> Column:
    return F.monotonically_increasing_id().alias("serial")


def _number_duplicate_keys(rows: DataFrame, repeated: HotKeys | None) -> DataFrame:
    """Make ``key`` unique by numbering the rows that share it. Without repeats all are first."""
    if repeated is None:
        rows = rows.withColumn("twin", F.lit(1).cast("long"))
    else:
        rows = with_sequence_columns(
            rows, ["key"], ["serial"], number="twin", hot=repeated
        )
    return rows.withColumn("key", F.col("key").withField("twin", F.col("twin"))).drop(
        "twin"
    )
