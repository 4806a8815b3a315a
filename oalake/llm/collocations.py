"""Phrases whose words occur together more often than apart, counted by sorting suffixes.

Every word starts a suffix: its language, then up to ``longest`` words of its piece of
text.  Suffixes go to tasks by ranges of their leading words.  Each task sorts its
pointers to them by a three-way quicksort, one word at a time: those equal to the pivot
go on with the next word, and how many they are is the count of the phrase so far.  A
part with fewer suffixes than a phrase needs is left unsorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oalake.llm.tables import partitions, stored

# Equal suffixes are counted before the shuffle within about this much text.
SLICE_BYTES = 8 << 20
# A sorting task gets the suffixes of about this much text.
TASK_BYTES = 6 << 20
# Text read, and suffixes left out for one taken, to find the ranges of the sorting tasks.
SAMPLE_BYTES, SAMPLE_STEP = 1 << 16, 128

END = b"."
PIECES = bytes.maketrans(b",;:!?\x0a\x0b\x0c\x0d", END * 9)
SUFFIXES = "part int, lang string, words binary, codes binary, weights binary"
COUNTS = "lang string, n_words int, phrase string, occurrences long"


def text_suffixes(text: bytes, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A text's words in order, its distinct suffixes in order as places of words, and how often each occurs.

    Places after the end of a piece are -1.
    """
    tokens = pa.array(text.lower().translate(PIECES).replace(END, b" . ").split(), pa.binary()).dictionary_encode()
    order = pc.sort_indices(tokens.dictionary)
    words = tokens.dictionary.take(order)
    place = np.empty(len(words), np.int64)
    place[order.to_numpy()] = np.arange(len(words))
    end = words.index(pa.scalar(END, pa.binary())).as_py()
    codes = np.append(place[tokens.indices.to_numpy()], np.full(longest, end))
    going, columns = np.ones(len(tokens), np.bool_), []
    for k in range(longest):
        going = going & (codes[k:k + len(tokens)] != end)
        columns.append(np.where(going, codes[k:k + len(tokens)], -1))
    rows = np.stack(columns, axis=1)[columns[0] >= 0]
    if (len(words) + 1) ** longest < 2**63:
        key = np.zeros(len(rows), np.int64)
        for k in range(longest):
            key = key * (len(words) + 1) + rows[:, k] + 1
        rows = rows[np.argsort(key)]
    else:
        rows = rows[np.lexsort(rows.T[::-1])]
    new = np.flatnonzero((np.diff(rows, axis=0, prepend=-2) != 0).any(axis=1))
    return words, rows[new], np.diff(np.append(new, len(rows)))


def suffix_slices(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """The language and ``text_suffixes`` of successive runs of whole texts."""
    texts: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            texts.setdefault(lang, []).append(data)
            held += len(data)
            if held >= SLICE_BYTES:
                yield from ((lang, *text_suffixes(END.join(parts) + END, longest)) for lang, parts in texts.items())
                texts, held = {}, 0
    yield from ((lang, *text_suffixes(END.join(parts) + END, longest)) for lang, parts in texts.items())


def spelled(lang: str, words: pa.Array, row: np.ndarray) -> tuple[bytes, ...]:
    """A suffix in full; these tuples sort as the suffixes do."""
    return lang.encode(), *(words[int(code)].as_py() for code in row if code >= 0)


def sampled(longest: int):
    """Every so many suffixes in full."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, rows, _ in suffix_slices(batches, longest):
            yield pa.RecordBatch.from_arrays([pa.array([list(spelled(lang, words, r)) for r in rows[::SAMPLE_STEP]], pa.list_(pa.binary()))], ["suffix"])
    return sample


def routed(borders: list[tuple[bytes, ...]], longest: int):
    """Cut every slice's suffixes at the borders; each part comes with its own words."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, rows, weights in suffix_slices(batches, longest):
            cuts = [0, *(bisect_left(range(len(rows)), border, key=lambda i: spelled(lang, words, rows[i])) for border in borders), len(rows)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    used, codes = np.unique(rows[a:b], return_inverse=True)
                    used = used[used >= 0]
                    codes = codes.reshape(b - a, longest) - int((rows[a:b] < 0).any())
                    blobs = b"\n".join(words.take(pa.array(used)).to_pylist()), codes.T.astype("<i4").tobytes(), weights[a:b].astype("<i4").tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([lang]), *(pa.array([blob], pa.binary()) for blob in blobs)],
                                                     ["part", "lang", "words", "codes", "weights"])
    return route


def equal_parts(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Three-way quicksort of the rows of ``words``, column by column, all parts of a step together.

    Yields (column, a row of each part that is equal up to that column, the part's
    weight) for weights of at least ``least``.  Lighter parts are abandoned.  A row ends
    at a negative word.
    """
    rows, part, column = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(1, np.int64)
    while len(rows):
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        key = words[rows, column[part]]
        pivot = key[(starts + np.append(starts[1:], len(rows))) // 2]
        side = pivot[part]
        going = []
        for equal, chosen in ((0, key < side), (1, key == side), (0, key > side)):
            held, of = rows[chosen], part[chosen]
            if not len(held):
                continue
            first = np.flatnonzero(np.diff(of, prepend=-1))
            weight, depth = np.add.reduceat(weights[held], first), column[of[first]]
            heavy = weight >= least
            if equal:
                heavy &= pivot[of[first]] >= 0
                for k in np.unique(depth[heavy]):
                    yield int(k), held[first[heavy & (depth == k)]], weight[heavy & (depth == k)]
                depth = depth + 1
                heavy &= depth < words.shape[1]
            sizes = np.diff(np.append(first, len(held)))
            going.append((held[np.repeat(heavy, sizes)], sizes[heavy], depth[heavy]))
        rows, sizes, column = (np.concatenate(c) for c in zip(*going))
        part = np.repeat(np.arange(len(sizes)), sizes)


def phrase_counts(least: int, longest: int):
    """Count the phrases of a range of suffixes.

    Those that its first or last suffix starts with may go on in a neighbouring range,
    so their counts are returned however small.
    """
    def count(group: pa.Table) -> pa.Table:
        names, codes, weights, ends, known = [], [], [], [], 0
        for lang, words, rows, weight in zip(*(group.column(c) for c in ("lang", "words", "codes", "weights"))):
            names.append(pa.array([lang.as_py().encode(), *words.as_py().split(b"\n")], pa.binary()))
            rows = np.frombuffer(rows.as_py(), "<i4").reshape(longest, -1).T
            ends += [spelled(lang.as_py(), names[-1][1:], rows[k]) for k in (0, -1)]
            codes.append(np.concatenate([np.full((len(rows), 1), known, np.int32), np.where(rows < 0, np.int32(-1), rows + np.int32(known + 1))], axis=1))
            weights.append(np.frombuffer(weight.as_py(), "<i4").astype(np.int64))
            known += len(names[-1])
        coded = pa.concat_arrays(names).dictionary_encode()
        names, places, weights = coded.dictionary, np.append(coded.indices.to_numpy(), np.int32(-1)), np.concatenate(weights)
        codes = np.concatenate([places[part] for part in codes])
        found = {}
        for edge in {end[:k + 1] for end in (min(ends), max(ends)) for k in range(len(end))}:
            same = np.ones(len(codes), np.bool_)
            for k, word in enumerate(edge):
                same &= codes[:, k] == names.index(pa.scalar(word, pa.binary())).as_py()
            found[edge] = int(weights[same].sum())
        for column, rows, weight in equal_parts(codes, weights, least):
            parts = [names.take(pa.array(codes[rows, k])).to_pylist() for k in range(column + 1)]
            found.update(zip(zip(*parts), weight.tolist()))
        rows = [(lang.decode(), len(words), b" ".join(words).decode(), n) for (lang, *words), n in found.items()]
        return pa.table([pa.array(c) for c in zip(*rows)], schema=pa.schema(
            [("lang", pa.string()), ("n_words", pa.int32()), ("phrase", pa.string()), ("occurrences", pa.int64())]))
    return count


def range_borders(texts: DataFrame, longest: int) -> list[tuple[bytes, ...]]:
    """Borders between ranges of suffixes of about equal size, from a small sample.

    They decide where suffixes are counted, not what is counted.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(partitions(texts.sparkSession), size // TASK_BYTES + 1)
    found = texts.sample(min(1.0, tasks * SAMPLE_BYTES / max(size, 1)), seed=1).mapInArrow(sampled(longest), "suffix array<binary>").collect()
    found = sorted(tuple(bytes(word) for word in r.suffix) for r in found)
    return sorted({found[k * len(found) // tasks] for k in range(1, tasks)}) if found else []


def part_of_phrase(first: Column, size: Column) -> Column:
    """``size`` words of ``phrase`` from the one numbered ``first``, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Reads ``text`` and ``lang``; other columns are ignored.  Punctuation marks and line
    ends cut a text into pieces, and blanks a piece into words; A-Z counts as a-z.  A
    phrase has 2 to ``longest`` words and at least ``least`` occurrences, overlapping
    ones included.  Its ``score`` is the least of 1,000,000 * a * a / (l * r), rounded
    down, over all cuts into a first and a last part, where a, l and r are the
    occurrences of phrase and parts.  A phrase inside a longer one that has at least
    ``absorbed_percent`` of its occurrences is left out.

    Returns each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.  Ties go to the more frequent, then
    to the phrase that sorts first.

    A NULL language counts as ``und``.  NULL and empty texts have no words.  Repeated
    rows count each.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sent = texts.mapInArrow(routed(range_borders(texts, longest), longest), SUFFIXES)
    counts = stored(sent.groupBy("part").applyInArrow(phrase_counts(least, longest), COUNTS)
                    .groupBy("lang", "n_words", "phrase").agg(F.sum("occurrences").alias("occurrences")).where(F.col("occurrences") >= least), "phrase-counts")

    longer = counts.where("n_words > 2").select(
        "lang", "occurrences", "phrase", "n_words", F.explode(F.expr("sequence(2, n_words - 1)")).alias("size"))
    inner = (longer.withColumn("first", F.explode(F.expr("sequence(1, n_words - size + 1)")))
             .select("lang", part_of_phrase(F.col("first"), F.col("size")).alias("phrase"), "occurrences")
             .groupBy("lang", "phrase").agg(F.max("occurrences").alias("longer")))
    kept = (counts.where("n_words > 1").join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("occurrences"), F.lit(True))))
    cuts = kept.withColumn("cut", F.explode(F.expr("sequence(1, n_words - 1)"))).select(
        "lang", "phrase", F.col("occurrences").alias("a"), "cut", part_of_phrase(F.lit(1), F.col("cut")).alias("left"),
        part_of_phrase(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right"))
    parts = counts.where(F.col("n_words").between(1, longest - 1))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("occurrences").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("occurrences").alias("r")), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    score = F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), (l * r).cast("decimal(38,0)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(counts.where("n_words = 0").select("lang", F.col("occurrences").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
