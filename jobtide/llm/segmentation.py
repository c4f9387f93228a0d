"""Segment names without spaces, such as `cheappills`, into their most likely words."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from jobtide.llm.batches import Columns, map_batches
from jobtide.llm.corpus import settle

MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets this base probability, multiplied by a factor per character.
UNKNOWN_WORD_PROBABILITY = 1e-6
UNKNOWN_LETTER_PROBABILITY = 0.1


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words` using a unigram `lexicon` (`word`, `probability`).

    The substrings of each name are joined to the lexicon, so the lexicon can be any size.
    """

    def segment_batch(batch: pa.RecordBatch) -> list[Columns]:
        probabilities = map(dict, batch["known"].to_pylist())
        return [
            {
                "name": batch["name"],
                "words": [*map(viterbi, batch["name"].to_pylist(), probabilities)],
            }
        ]

    name_length = length("name")
    starts = (
        names.select("name")
        .where(name_length > 0)
        .distinct()
        .withColumn("start", explode(sequence(lit(1), name_length)))
    )
    max_length = least(name_length - col("start") + 1, lit(MAX_WORD_LENGTH))
    substrings = starts.withColumn(
        "length", explode(sequence(lit(1), max_length))
    ).select("name", col("name").substr(col("start"), col("length")).alias("word"))
    entry = when(col("probability") > 0, struct("word", "probability"))
    candidates = substrings.join(
        settle(lexicon.select("word", "probability"), "lexicon"), "word", "left"
    )
    known_words = candidates.groupBy("name").agg(
        map_from_entries(collect_set(entry)).alias("known")
    )
    return map_batches(known_words, segment_batch, "name string, words array<string>")


def viterbi(name: str, probabilities: dict[str, float]) -> list[str]:
    """Return the segmentation of `name` that maximizes the product of word probabilities.

    Ties are broken by preferring the longer last word.
    """

    def word_cost(word: str) -> float:
        unknown_cost = -math.log(UNKNOWN_WORD_PROBABILITY) - len(word) * math.log(
            UNKNOWN_LETTER_PROBABILITY
        )
        return (
            min(unknown_cost, -math.log(probabilities[word]))
            if word in probabilities
            else unknown_cost
        )

    # For each prefix, store its minimum cost and a backpointer to the start of its last word.
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
