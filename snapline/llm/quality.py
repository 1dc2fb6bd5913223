"""Text quality by perplexity under an n-gram model of trusted text, and by words typical of toxic text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.llm.scratch import numbered, saved

#: Length of the n-grams, in characters.
ORDER = 5
#: Bits of a character in an n-gram's number. Characters up to U+07FF have their own symbol; later ones share 2,048.
BITS = 12
#: Added to the number of a word's first letters, to tell it from an n-gram's.
HEAD = 1 << (ORDER * BITS)
#: Bytes of text that are looked up together, on average. Larger corpora have more blocks, not larger ones.
BLOCK_BYTES = 32 << 20
#: N-grams sorted at a time.
SLICE = 1 << 22
#: Share of toxic words assumed in a toxic text.
TOXIC_SHARE = 0.1

_CODEC = "zstd"
#: Symbols of letters. The first of the shared ones are mostly punctuation.
_LETTERS = np.array([chr(symbol).isalpha() if symbol < 2048 else symbol >= 2160 for symbol in range(1 << BITS)])


def symbols(text: str) -> np.ndarray:
    """The symbol of each character in lower case, after ``ORDER - 1`` line ends."""
    points = np.frombuffer(("\n" * (ORDER - 1) + text.lower()).encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where(points < 2048, points, 2048 + points % 2048)


def ngrams(found: np.ndarray) -> np.ndarray:
    """The number of the n-gram that ends at each character."""
    codes = np.zeros(len(found) - ORDER + 1, np.int64)
    for place in range(ORDER):
        codes = codes << BITS | found[place : place + len(codes)]
    return codes


def heads(found: np.ndarray) -> np.ndarray:
    """The number of each word's first ``ORDER`` letters, or of all if it has fewer."""
    letter = _LETTERS[found]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    padded, inside = np.append(found, np.zeros(ORDER, np.int64)), np.ones(len(starts), bool)
    codes = np.zeros(len(starts), np.int64)
    for place in range(ORDER):
        following = padded[starts + place]
        inside &= _LETTERS[following]
        codes = codes << BITS | np.where(inside, following, 0)
    return codes + HEAD


def tally(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram and word head of the texts, in order, and how often each occurs."""
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting, size = [np.zeros(0, np.int64)], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, often = np.unique(np.concatenate(waiting), return_counts=True)
        every, places = np.unique(np.concatenate([grams, new]), return_inverse=True)
        return every, np.bincount(places, np.concatenate([counts, often]), len(every)).astype(np.int64)

    for text in texts:
        found = symbols(text)
        waiting += [ngrams(found), heads(found)]
        size += len(waiting[-2]) + len(waiting[-1])
        if size > SLICE:
            grams, counts = merged()
            waiting, size = [np.zeros(0, np.int64)], 0
    return merged()


def _packed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec(_CODEC)
    encoded = ((t.as_py() or "").encode() for t in texts)
    return pa.array([len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in encoded], pa.binary())


def _unpacked(packed: Iterable[pa.Scalar]) -> Iterator[str]:
    codec = pa.Codec(_CODEC)
    for value in packed:
        data = value.as_py()
        yield codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True).decode()


def _count_block(texts: pa.Table, marks: pa.Table) -> pa.Table:
    """``(block, gram, good, toxic)``: all n-grams of a block, with their counts in its trusted and toxic texts."""
    parts = dict(zip(marks["row"].to_pylist(), marks["toxic"].to_pylist()))
    kinds = np.array([{False: 0, True: 1}.get(parts.get(row), 2) for row in texts["row"].to_pylist()], np.int64)
    tallies = [tally(_unpacked(texts["packed"].take(pa.array(np.flatnonzero(kinds == kind))))) for kind in range(3)]
    grams = np.unique(np.concatenate([found for found, _ in tallies]))
    columns = {"block": np.full(len(grams), texts["block"][0].as_py() if len(texts) else 0), "gram": grams}
    for name, (found, counts) in zip(("good", "toxic"), tallies):
        columns[name] = np.zeros(len(grams), np.int64)
        columns[name][np.searchsorted(grams, found)] = counts
    return pa.table(columns)


def _score_block(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Sums of the weights of each text's n-grams and word heads."""
    grams, worth = weights["gram"].to_numpy(), weights["weight"].to_numpy()
    order = np.argsort(grams)
    grams, worth = grams[order], worth[order]
    sums = []
    for text in _unpacked(texts["packed"]):
        found = symbols(text)
        codes, words = ngrams(found), heads(found)
        sums.append((len(codes), worth[np.searchsorted(grams, codes)].sum(), len(words), worth[np.searchsorted(grams, words)].sum()))
    length, bits, words, evidence = zip(*sums) if sums else ((),) * 4
    return pa.table({
        "number": texts["number"], "length": pa.array(length, pa.int64()), "bits": pa.array(bits, pa.float64()),
        "words": pa.array(words, pa.int64()), "evidence": pa.array(evidence, pa.float64()),
    })


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(gram, chance)``: interpolated modified Kneser-Ney probability of each n-gram's last character after the others.

    ``counts`` has ``(gram, seen)`` for every n-gram of interest, also those never seen. Lower orders
    use the number of different characters that an n-gram follows; the lowest is mixed with the
    uniform distribution. So no n-gram has the probability 0, however little text there is.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << order * BITS) - 1)).alias("gram")
        levels.append(levels[-1].groupBy(shorter).agg(F.count_if(F.col("seen") > 0).alias("seen")))
    repeats = [level.agg(*(F.count_if(F.col("seen") == n).alias(f"n{n}") for n in (1, 2, 3, 4))).withColumn("level", F.lit(i)) for i, level in enumerate(levels)]
    tables = repeats[0]
    for table in repeats[1:]:
        tables = tables.unionAll(table)
    often = {row["level"]: [max(row[f"n{n}"], 1) for n in (1, 2, 3, 4)] for row in tables.collect()}
    chances = None
    for i, level in reversed(list(enumerate(levels))):
        context = Window.partitionBy(F.shiftright("gram", BITS))
        discount = _discount(F.col("seen"), often[i])
        rows = level.select("gram", "seen", discount.alias("discount"), F.sum("seen").over(context).alias("total"), F.sum(discount).over(context).alias("spare"))
        if chances is None:
            rows = rows.withColumn("lower", F.lit(2.0**-BITS))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (ORDER - i - 1) * BITS) - 1))
            rows = rows.withColumn("suffix", shorter).join(chances.toDF("suffix", "lower"), "suffix")
        mixed = (F.col("seen") - F.col("discount") + F.col("spare") * F.col("lower")) / F.col("total")
        chances = rows.select("gram", F.when(F.col("total") > 0, mixed).otherwise(F.col("lower")).alias("chance"))
    return chances


def discounts(once: int, twice: int, thrice: int, four: int) -> list[float]:
    """What n-grams seen once, twice and more often give up, from how many n-grams were seen so often."""
    ratio = once / (once + 2 * twice)
    steps = (1 - 2 * ratio * twice / once, 2 - 3 * ratio * thrice / twice, 3 - 4 * ratio * four / thrice)
    return [min(max(step, 0.01), most) for step, most in zip(steps, (1, 2, 3))]


def _discount(seen: Column, often: list[int]) -> Column:
    one, two, more = discounts(*often)
    return F.when(seen == 0, 0.0).when(seen == 1, one).when(seen == 2, two).otherwise(more)


def toxic_evidence(counts: DataFrame) -> DataFrame:
    """``(gram, weight)``: log of how much likelier each word head is in toxic text than in trusted text.

    ``counts`` has ``(gram, good, toxic)``. A toxic text is taken for trusted text with a share of
    ``TOXIC_SHARE`` toxic words, so a word that toxic text lacks says little.
    """
    good, toxic, kinds = counts.agg(F.sum("good"), F.sum("toxic"), F.count("*")).first()
    usual = (F.col("good") + 0.3) / ((good or 0) + 0.3 * max(kinds, 1))
    ratio = (F.col("toxic") / usual + 25) / ((toxic or 0) + 25)
    return counts.select("gram", F.log(1 - TOXIC_SHARE + TOXIC_SHARE * ratio).alias("weight"))


def _scores(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """``(number, length, bits, words, evidence)`` of each text, by a model of the marked ones.

    Each block of texts asks once for every n-gram that it holds. So what is joined with the counts
    grows with the blocks' vocabulary, not with the length of the texts.
    """
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    block = F.pmod("row", F.lit(size // BLOCK_BYTES + 1)).alias("block")
    texts = rows.select("number", F.xxhash64("number").alias("row"), F.arrow_udf(_packed, "binary")("text").alias("packed")).select("*", block)
    marked = marks.select(F.xxhash64("number").alias("row"), "toxic").select("*", block)
    counted = texts.groupBy("block").cogroup(marked.groupBy("block")).applyInArrow(_count_block, "block long, gram long, good long, toxic long")
    met = saved(counted, "block-ngrams")
    counts = saved(met.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("toxic").alias("toxic")), "ngrams")
    chances = kneser_ney(counts.where(F.col("gram") < HEAD).select("gram", F.col("good").alias("seen")))
    weights = chances.select("gram", (-F.log2("chance")).alias("weight")).unionAll(toxic_evidence(counts.where(F.col("gram") >= HEAD)))
    answers = met.select("block", "gram").join(weights.hint("shuffle_merge"), "gram").select("block", "gram", "weight")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, rows.select("number").schema.add("length", "long").add("bits", "double").add("words", "long").add("evidence", "double")
    )


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, prior_length: int = 300, number: str | None = None) -> DataFrame:
    """``(number, doc_id, lang, perplexity, limit, toxicity, toxicity_limit, keep)`` for each row of ``docs``.

    ``number`` names a column that tells the rows apart; without one they are numbered. Labels go by
    ``doc_id``, and count for each row with that id; rows without one are judged like others.

    The model is trained on whole texts that ``labels`` call good and not toxic: on those of every
    other id. The rest set the limits, since a model knows its own texts too well. A document is kept
    while neither its perplexity nor its toxicity is above the given quantile of theirs in its
    language, or of all of them where the language has none. Perplexity is per character, and counts
    ``prior_length`` average characters of the language in, since a few words say little. Toxicity
    sums up the evidence of all words, over the square root of their number. So empty and NULL texts
    are average and are kept. Without any trusted document to set limits all are kept.
    """
    if number is None:
        rows = numbered(docs.select("doc_id", "lang", "text")).select("number", "row.*")
    else:
        rows = docs.select(F.col(number).alias("number"), "doc_id", "lang", "text")
    toxic, good = F.coalesce(F.col("toxic") == 1, F.lit(False)), F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(toxic).alias("toxic"), F.max(good).alias("good")).where("toxic OR good")
    trained = F.col("toxic") | (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    marks = rows.select("number", "doc_id").join(known.hint("shuffle_merge"), "doc_id").select("number", "toxic", trained.alias("trained"))
    scores = saved(_scores(rows, marks.where("trained")), "text-scores")
    held_out = marks.where("NOT trained").select("number", F.lit(True).alias("held_out"))
    costs = saved(rows.select("number", "doc_id", "lang").join(scores, "number").join(held_out, "number", "left"), "text-costs")

    good_costs = costs.where("held_out")
    rate = (F.sum("bits") / F.greatest(F.sum("length"), F.lit(1))).alias("rate")
    overall = good_costs.agg(F.coalesce(rate, F.lit(0.0)).alias("any_rate"))
    rates = good_costs.groupBy(F.col("lang").alias("of")).agg(rate)
    score = (F.col("bits") + prior_length * F.coalesce("rate", "any_rate")) / (F.col("length") + prior_length)
    toxicity = F.col("evidence") / F.sqrt(F.col("words") + 20)
    scored = costs.crossJoin(F.broadcast(overall)).join(rates, F.col("lang").eqNullSafe(F.col("of")), "left")
    scored = scored.select("number", "doc_id", "lang", "held_out", score.alias("score"), toxicity.alias("toxicity"))
    reference = scored.where("held_out")
    limits = [F.percentile_approx(name, quantile, 10_000).alias(f"{name}_limit") for name in ("score", "toxicity")]
    by_language = reference.groupBy(F.col("lang").alias("of")).agg(*limits)
    whole = reference.agg(*limits).toDF("any_score", "any_toxicity")
    judged = scored.crossJoin(F.broadcast(whole)).join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left")
    highest, worst = (F.coalesce(f"{name}_limit", f"any_{name}", F.lit(float("inf"))) for name in ("score", "toxicity"))
    return judged.select(
        "number", "doc_id", "lang", F.pow(F.lit(2.0), "score").alias("perplexity"), F.pow(F.lit(2.0), highest).alias("limit"),
        "toxicity", worst.alias("toxicity_limit"), ((F.col("score") <= highest) & (F.col("toxicity") <= worst)).alias("keep"),
    )
