"""Test items that leaked into training documents.

The test items form an inverted index of word pairs with BM25 weights.  Every
passage of every document queries it by block-max WAND, which skips items and
whole blocks that cannot reach the threshold.  Each item found is then checked
for how much of its question and of its answer the passage repeats.  Items of
a few words have too few pairs for that and are looked for as they stand.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Scripts that put no blanks between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
#: Words, single characters of such scripts, and signs.
TOKEN = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]")
K1, B = 1.2, 0.75
BLOCK = 64
Pair = tuple[str, str]


class ShortItems:
    """Test items of a few words, found where a text repeats all their words and signs, in any case and spacing.

    A question with its answer, or a sentence as long as ``min_words`` words, two
    characters of an unspaced script counting as one, is found anywhere.  Ordinary
    sentences hold shorter phrases, so these must stand between signs or line ends,
    and single words or mere signs on a line of their own.
    """

    def __init__(self, items: list[tuple[int, str]], min_words: int):
        self.tree: dict = {}
        for item, text in items:
            tokens, lines = TOKEN.findall(text.lower()), text.strip().split("\n", 1)
            words = sum(0.5 if re.match(f"[{UNSPACED}]", t) else 1 for t in tokens if WORD.match(t))
            node = self.tree
            for token in tokens:
                node = node.setdefault(token, {})
            if tokens:
                anywhere = words >= min_words or len(lines) > 1 and all(map(WORD.search, lines))
                node.setdefault(None, []).append((item, anywhere, words >= 2))

    def find(self, text: str) -> set[int]:
        """Items that the text repeats."""
        if not self.tree:
            return set()
        text = text.lower()
        spans = [m.span() for m in TOKEN.finditer(text)]
        tokens = [text[a:b] for a, b in spans]

        def apart(k: int, signs: bool) -> bool:
            """Whether a line or the text ends between tokens k - 1 and k, or else, with ``signs``, one of them is a sign."""
            return (k in (0, len(tokens)) or "\n" in text[spans[k - 1][1]:spans[k][0]]
                    or signs and not (WORD.match(tokens[k - 1]) and WORD.match(tokens[k])))

        found = set()
        for i, token in enumerate(tokens):
            node, k = self.tree.get(token), i + 1
            while node is not None:
                for item, anywhere, signs in node.get(None, ()):
                    if anywhere or apart(i, signs) and apart(k, signs):
                        found.add(item)
                node, k = node.get(tokens[k]) if k < len(tokens) else None, k + 1
        return found


@dataclass
class Postings:
    """Items that hold a term, in order, with their weights and the largest weight per block."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    blocks: list[float] = field(default_factory=list)
    most: float = 0.0


class ItemIndex:
    """BM25 index of test items whose terms are pairs of neighbouring words.

    Weights are divided by what an item scores against itself, so a passage's
    score is the share of the item that it repeats, rare pairs counting most.
    An item's first line is its question and the rest its answer.  Items of
    fewer than ``min_words`` words follow after the others, as ``short`` ones.
    """

    def __init__(self, items: list[tuple[int, str | None]], min_words: int = 5):
        self.ids, self.words, self.question = [], [], []
        short = []
        for item, text in sorted((i, t) for i, t in items if i is not None and t):
            words = WORD.findall(text.lower())
            if len(words) >= min_words:
                self.ids.append(item)
                self.words.append(words)
                self.question.append(len(WORD.findall(text.strip().split("\n", 1)[0])) or len(words))
            else:
                short.append((item, text))
        self.short = ShortItems([(len(self.ids) + k, text) for k, (_, text) in enumerate(short)], min_words)
        self.ids += [item for item, _ in short]
        self.longest = max(map(len, self.words), default=0)
        counts = [Counter(zip(w, w[1:])) for w in self.words]
        holders = Counter(pair for c in counts for pair in c)
        mean = sum(map(len, self.words)) / max(1, len(self.words))
        self.terms: dict[Pair, Postings] = defaultdict(Postings)
        for k, count in enumerate(counts):
            damp = K1 * (1 - B + B * len(self.words[k]) / mean)
            weights = {p: math.log(1 + (len(counts) - holders[p] + 0.5) / (holders[p] + 0.5)) * n * (K1 + 1) / (n + damp)
                       for p, n in count.items()}
            total = sum(weights.values())
            for pair, weight in weights.items():
                self.terms[pair].items.append(k)
                self.terms[pair].weights.append(weight / total)
        for postings in self.terms.values():
            postings.blocks = [max(postings.weights[i:i + BLOCK]) for i in range(0, len(postings.items), BLOCK)]
            postings.most = max(postings.blocks)
        self.terms = dict(self.terms)

    def search(self, pairs: set[Pair], threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for the query's pairs reaches ``threshold``, with its score."""
        lists = [[p.items[0], 0, p] for p in map(self.terms.__getitem__, pairs)]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, -1
            for k, (_, _, postings) in enumerate(lists):
                bound += postings.most
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            reach, beyond = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.ids)
            for _, at, postings in lists[:pivot + 1]:
                block = bisect_left(postings.items, item, at) // BLOCK
                if block < len(postings.blocks):
                    reach += postings.blocks[block]
                    beyond = min(beyond, postings.items[block * BLOCK + BLOCK - 1] + 1
                                 if block * BLOCK + BLOCK <= len(postings.items) else beyond)
            if reach < threshold:
                target = max(beyond, item + 1)
            elif lists[0][0] == item:
                score = sum(p.weights[at] for _, at, p in lists[:pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            for entry in lists[:pivot + 1]:
                if entry[0] < target:
                    items = entry[2].items
                    entry[1] = bisect_left(items, target, entry[1])
                    entry[0] = items[entry[1]] if entry[1] < len(items) else -1
            lists = [x for x in lists if x[0] >= 0]
        return found

    def overlap(self, item: int, pairs: set[Pair]) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that stand in a shared pair; an absent answer counts as 1."""
        words, cut = self.words[item], self.question[item]
        shared = [p in pairs for p in zip(words, words[1:])]
        covered = [a or b for a, b in zip([False, *shared], [*shared, False])]
        answer = covered[cut:]
        return sum(covered[:cut]) / cut, sum(answer) / len(answer) if answer else 1.0

    def leaks(self, text: str | None, threshold: float, min_overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items that the text repeats: per index position the best (score, question, answer overlap).

        Passages are twice as long as the longest item and start at every such
        length, so each copy of an item lies whole inside some passage.
        """
        words = WORD.findall((text or "").lower())
        known, step = self.terms, self.longest
        hits = [(i, p) for i, p in enumerate(zip(words, words[1:])) if p in known]
        passages = defaultdict(set)
        for i, pair in hits:
            passages[i // step].add(pair)
        found: dict[int, tuple[float, float, float]] = dict.fromkeys(self.short.find(text or ""), (1.0, 1.0, 1.0))
        for k in sorted(passages.keys() | {k - 1 for k in passages}):
            pairs = passages.get(k, set()) | passages.get(k + 1, set())
            if sum(known[p].most for p in pairs) < threshold:
                continue
            for item, score in self.search(pairs, threshold):
                question, answer = self.overlap(item, pairs)
                if min(question, answer) >= min_overlap:
                    found[item] = max(found.get(item, (0.0,)), (score, question, answer))
        return found


def item_indexes(items: DataFrame, max_chars: int = 20_000_000) -> list[ItemIndex]:
    """Indexes of all items (item_id, text), each over at most about ``max_chars`` characters.

    Test sets are small beside a corpus; a larger one gives several indexes, which
    are searched one after another, so no index outgrows a task's memory.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + size // max_chars
    part = F.pmod(F.xxhash64("item_id"), F.lit(shards))
    indexes = (ItemIndex([tuple(r) for r in items.where(part == k).select("item_id", "text").collect()])
               for k in range(shards))
    return [x for x in indexes if x.ids]


def leaked_items(context: SparkContext, index: ItemIndex, threshold: float = 0.5, min_overlap: float = 0.5):
    """Column function from text to the items it leaks, with score and overlaps; none for NULL."""
    shared = context.broadcast(index)

    @F.pandas_udf("array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>")
    def leaked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = shared.value
        for batch in texts:
            yield pd.Series([[{"item_id": index.ids[k], "score": s, "question_overlap": q, "answer_overlap": a}
                              for k, (s, q, a) in sorted(index.leaks(t, threshold, min_overlap).items())]
                             for t in batch], dtype=object)

    return leaked


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and test item that it leaks: doc_id, item_id, score and both overlaps.

    Documents without a leak have no row.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = None
    for index in item_indexes(read_table(spark, data_dir, "benchmark")) or [ItemIndex([])]:
        leaks = documents.select("doc_id", F.explode(leaked_items(spark.sparkContext, index)("text")).alias("leak"))
        out = leaks if out is None else out.unionByName(leaks)
    return out.select("doc_id", "leak.*")
