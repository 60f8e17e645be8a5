"""A trigram language model whose trie is built and queried in pieces, each by one Spark task.

A token's probability after the two before it is interpolated with absolute discounting: from what
the pair before it was followed by, what the word before it was followed by, and the word alone. The
first two depend on counts around the middle word only. So all tokens, of training texts and others,
go once to the piece of the trie that their middle word belongs to. A piece counts its training
tokens, stores the n-grams in Elias-Fano levels, looks all its tokens up there, and sends back one sum
for each text. No n-gram is left out, and none travels again after it is counted. Words outside the
``WORDS`` most frequent ones, seen or not, have an equal share of the probability that no context
decides; pairs and triples with them count like all others.

Pieces have a bounded size however frequent a word is. The tokens after a word seen over ``CONTEXT`` times
are divided by the words before it, and those after a pair seen that often by its texts. What follows such
a word or pair is counted over all training texts first, and every piece is told the counts that its
tokens need. So a probability is the same however contexts are divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.elias_fano import EliasFano, Level, mapped, quantised
from floorline.llm.texts import held_out, table
from floorline.session import work_root

#: Words with a probability of their own where no context tells more.
WORDS = 1 << 19
#: Tokens after which a context is divided, and tokens in a piece of the trie.
CONTEXT, PIECE = 1 << 19, 1 << 20
#: Counters for pairs, to find those that need dividing.
PAIRS = 1 << 16
#: Taken off every counted pair and triple for those that were not seen.
DISCOUNT = 0.75
#: Tokens hashed and sent at a time.
BLOCK = 1 << 20
#: The end of a text is a token too; no word is empty.
END = ""
#: Stands for the words before a text.
START = np.uint64(0)
SEED = 42
#: Set in the keys of pairs and of parts of divided contexts, never in those of words.
PART = np.uint64(1 << 63)
END_KEY = xxhash.xxh64_intdigest(END.encode(), SEED) >> 1
#: Texts whose sums come together in one task: two to this power.
RANGE = 15


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Token keys of 63 bits of the ``text`` column, the places where texts start, and their rows, some texts at a time."""
    digest = xxhash.xxh64_intdigest
    end = digest(END.encode(), SEED)
    one = np.uint64(1)
    hashes: list[int] = []
    starts: list[int] = []
    done = 0
    for text in batch.column("text").cast(pa.binary()):
        starts.append(len(hashes))
        hashes += [digest(word, SEED) for word in (text.as_py() or b"").lower().split()]
        hashes.append(end)
        if len(hashes) >= BLOCK:
            yield np.array(hashes, dtype=np.uint64) >> one, np.array(starts), slice(done, done + len(starts))
            done += len(starts)
            hashes, starts = [], []
    if starts:
        yield np.array(hashes, dtype=np.uint64) >> one, np.array(starts), slice(done, done + len(starts))


def two_before(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token two places before each token and the one right before it."""
    before = np.roll(hashes, 1)
    before[starts] = START
    earlier = np.roll(before, 1)
    earlier[starts] = START
    return earlier, before


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key of two."""
    key = (first ^ (second * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return (key ^ (key >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) ^ (key >> np.uint64(29))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, key, n, trained``: tokens by word, and by counter of the two words before a token."""

    def rows(pair: bool, key: np.ndarray, n: np.ndarray, trained: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(key), pair)), pa.array(key.view(np.int64)), pa.array(n), pa.array(trained)]
        return pa.RecordBatch.from_arrays(columns, ["pair", "key", "n", "trained"])

    pairs = np.zeros(PAIRS, dtype=np.int64)
    for batch in batches:
        trained = batch.column("trained").to_numpy(zero_copy_only=False)
        for hashes, starts, texts in blocks(batch):
            learned = np.repeat(trained[texts], np.diff(np.append(starts, len(hashes))))
            words, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            yield rows(False, words, n, np.bincount(at[learned], minlength=len(words)))
            yield rows(False, np.array([START]), np.array([len(starts)]), np.array([0]))
            pairs += np.bincount((mixed(*two_before(hashes, starts)) % np.uint64(PAIRS)).astype(np.int64), minlength=PAIRS)
    used = np.flatnonzero(pairs)
    yield rows(True, used, pairs[used], np.zeros(len(used), dtype=np.int64))


def places(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each of ``asked`` is in the sorted ``known``, -1 where it is not."""
    if not len(known):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[at] == asked, at, -1)


@dataclass
class Division:
    """Into how many parts frequent words and pairs are divided, and how many pieces the trie has."""

    words: np.ndarray
    word_parts: np.ndarray
    pair_parts: np.ndarray
    pieces: int

    def contexts(self, earlier: np.ndarray, before: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The key of each token's context: the word before it or, if that is divided, one of its parts."""
        at = places(self.words, before)
        rows = np.flatnonzero(at >= 0)
        if not len(rows):
            return before
        by_word = earlier[rows] % self.word_parts[at[rows]]
        by_text = text[rows] % self.pair_parts[(mixed(earlier[rows], before[rows]) % np.uint64(PAIRS)).astype(np.int64)]
        keys = before.copy()
        keys[rows] = mixed(before[rows], (by_word << np.uint64(32)) + by_text) | PART
        return keys

    def piece(self, earlier: np.ndarray, before: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The piece of the trie that each token goes to."""
        return (mixed(self.contexts(earlier, before, text), START) % np.uint64(self.pieces)).astype(np.min_scalar_type(self.pieces))


def squeezed(values: np.ndarray) -> bytes:
    """The array compressed, all first bytes before all second ones and so on."""
    if not len(values):
        return zstandard.compress(b"")
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def asker(division: Division) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Asks how often each word follows a divided word or pair, and says how often it does here.

    Returns ``share, contexts, followers, counts``, compressed: the divided contexts with their numbers of
    followers, the followers' keys, and for each the piece that asks and the training tokens counted.
    """
    shares = division.pieces // 4 + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained, part = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("trained", "part"))
            for keys, starts, texts in blocks(batch):
                earlier, before = two_before(keys, starts)
                rows = np.flatnonzero(places(division.words, before) >= 0)
                if not len(rows):
                    continue
                text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))[rows]
                earlier, before, word = earlier[rows], before[rows], keys[rows]
                piece = division.piece(earlier, before, part[texts].view(np.uint64)[text])
                both = mixed(earlier, before)
                pairs = np.flatnonzero(division.pair_parts[(both % np.uint64(PAIRS)).astype(np.int64)] > 1)
                context = np.append(before, both[pairs] | PART)
                follower = mixed(context, np.append(word, word[pairs]))
                piece, learned = (np.append(c, c[pairs]) for c in (piece, trained[texts][text]))
                share = (follower % np.uint64(shares)).astype(np.min_scalar_type(shares))

                order = np.lexsort((piece, follower, context, share))
                context, follower, piece, share = (c[order] for c in (context, follower, piece, share))
                first = np.flatnonzero(np.append(True, (np.diff(follower) != 0) | (piece[1:] != piece[:-1])))
                n = np.add.reduceat(learned[order].astype(np.int64), first)
                context, follower, piece, share = (c[first] for c in (context, follower, piece, share))
                out = []
                for some in np.split(np.arange(len(first)), np.flatnonzero(share[1:] != share[:-1]) + 1):
                    begin = np.flatnonzero(np.append(True, np.diff(context[some]) != 0))
                    heads = np.stack([context[some][begin], np.diff(np.append(begin, len(some))).astype(np.uint64)])
                    counts = np.stack([piece[some].astype(np.uint32), n[some].astype(np.uint32)])
                    out.append((int(share[some[0]]), squeezed(heads.ravel()), squeezed(np.diff(follower[some], prepend=START)), squeezed(counts.ravel())))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["share", "contexts", "followers", "counts"])

    return ask


ANSWERS = "piece long, others binary, tokens binary, context long, seen long, kinds long"


def answer(asked: pa.Table) -> pa.Table:
    """Adds up all counts of some followers (``ANSWERS``).

    There is a row for each piece that asked, with followers' keys and training counts, and one for each
    divided context, with its training tokens and different followers among these.
    """
    heads = [restored(c.as_py(), np.uint64).reshape(2, -1) for c in asked.column("contexts")]
    context = np.concatenate([np.repeat(keys, n.astype(np.int64)) for keys, n in heads])
    follower = np.concatenate([np.cumsum(restored(c.as_py(), np.uint64), dtype=np.uint64) for c in asked.column("followers")])
    piece, n = np.concatenate([restored(c.as_py(), np.uint32).reshape(2, -1) for c in asked.column("counts")], axis=1)
    follower, first, at = np.unique(follower, return_index=True, return_inverse=True)
    count = np.bincount(at, n).astype(np.int64)

    contexts, of = np.unique(context[first[count > 0]], return_inverse=True)
    seen, kinds = np.bincount(of, count[count > 0]).astype(np.int64), np.bincount(of)
    wanted = count[at] > 0
    piece, at = np.divmod(np.unique(piece[wanted].astype(np.int64) * len(follower) + at[wanted]), len(follower))
    parts = np.split(np.arange(len(at)), np.flatnonzero(np.diff(piece)) + 1) if len(at) else []
    none = lambda rows: [None] * len(rows)
    columns = [
        [*(int(piece[p[0]]) for p in parts), *none(contexts)],
        [*(squeezed(np.diff(follower[at[p]], prepend=START)) for p in parts), *none(contexts)],
        [*(squeezed(count[at[p]]) for p in parts), *none(contexts)],
        *([*none(parts), *c.tolist()] for c in (contexts.view(np.int64), seen, kinds)),
    ]
    kinds_of = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds_of)], names=[field.split()[0] for field in ANSWERS.split(", ")])


@dataclass
class Divided:
    """The keys of divided words and pairs in order, their training tokens and how many different ones these are."""

    keys: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray

    def shares(self, context: np.ndarray, word: np.ndarray, followers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows whose context is divided, their words' shares after discounting and what is left to shorter contexts."""
        at = places(self.keys, context)
        rows = np.flatnonzero(at >= 0)
        at = at[rows]
        follower = places(followers, mixed(context[rows], word[rows]))
        n = np.where(follower >= 0, counts[follower], DISCOUNT) if len(counts) else DISCOUNT
        return rows, (n - DISCOUNT) / self.seen[at], DISCOUNT * self.kinds[at] / self.seen[at]


@dataclass
class Words:
    """The most frequent words' keys in order, their ranks, and by rank their training counts and probabilities.

    ``others`` is the probability of any other word.
    """

    keys: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    alone: np.ndarray
    others: float

    def rank(self, asked: np.ndarray) -> np.ndarray:
        """The ranks of some keys, -1 for other words."""
        at = places(self.keys, asked)
        return np.where(at >= 0, self.ranks[at], -1) if len(self.keys) else at


def sender(division: Division, known: Words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends every token with the two before it to its piece: ``piece, others, tokens, texts``, compressed.

    ``tokens`` has three numbers for each token: ranks of frequent words or, from their number on, places
    in ``others``. ``texts`` has for each text its row number, flags (1: trained on, 2: has an id) and number
    of tokens here and, only where its first token goes, its id, frequent words and their part of the base score.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = len(known.keys)
        logs = np.log10(known.counts + 1)
        for batch in batches:
            row, part = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "part"))
            ids = batch.column("doc_id")
            trained, has_id = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (batch.column("trained"), ids.is_valid()))
            ids = ids.fill_null(0).to_numpy()
            for keys, starts, texts in blocks(batch):
                text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
                earlier, before = two_before(keys, starts)
                piece = division.piece(earlier, before, part[texts].view(np.uint64)[text])
                words, at = np.unique(keys, return_inverse=True)
                rank = known.rank(words)[at].astype(np.int32)
                in_table = rank >= 0
                n_known = np.bincount(text[in_table], known.counts[rank[in_table]] > 0, minlength=len(starts)).astype(np.int64)
                base = np.bincount(text[in_table], logs[rank[in_table]], minlength=len(starts)).view(np.int64)
                codes = np.stack([np.where(before == START, -1, np.roll(rank, 1)), np.where(earlier == START, -1, np.roll(rank, 2)), rank])
                keyed = np.stack([before, earlier, keys])
                first = np.zeros(len(keys), dtype=bool)
                first[starts] = True
                order = np.argsort(piece, kind="stable")
                out = []
                for rows in np.split(order, np.flatnonzero(np.diff(piece[order])) + 1):
                    tokens = codes[:, rows]
                    rare = tokens < 0
                    others, place = np.unique(keyed[:, rows][rare], return_inverse=True)
                    tokens[rare] = place + frequent
                    its, n = np.unique(text[rows], return_counts=True)
                    head = np.isin(its, text[rows[first[rows]]], assume_unique=True)
                    about = np.stack([row[texts][its], trained[texts][its] + 2 * (has_id[texts][its] * head), n, ids[texts][its] * head, n_known[its] * head, base[its] * head])
                    out.append((int(piece[rows[0]]), squeezed(np.diff(others, prepend=START)), squeezed(tokens.astype(np.uint32).ravel()), squeezed(about.ravel())))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["piece", "others", "tokens", "texts"])

    return send


@dataclass
class Trie:
    """One piece: for each context its next words and the words before it, and for both together the next words.

    Levels hold log10 shares: of next words after discounting, and of what is left to shorter contexts.
    """

    after: Level
    before: Level
    after_both: Level
    left: np.ndarray

    @classmethod
    def of(cls, context: np.ndarray, before: np.ndarray, word: np.ndarray, size: int) -> Trie:
        """The trie of training tokens, given as numbers below ``size``."""
        after, n = np.unique(context * size + word, return_counts=True)
        seen, kinds = np.bincount(context, minlength=size), np.bincount(after // size, minlength=size)
        pairs, pair, of_pair = np.unique(context * size + before, return_inverse=True, return_counts=True)
        both, n_both = np.unique(pair * size + word, return_counts=True)
        share = lambda part, whole: np.log10(part / whole)
        levels = {
            "after": Level.of(size, after // size, after % size, share(n - DISCOUNT, seen[after // size])),
            "before": Level.of(size, pairs // size, pairs % size, share(DISCOUNT * np.bincount(both // size, minlength=len(pairs)), of_pair)),
            "after_both": Level.of(len(pairs), both // size, both % size, share(n_both - DISCOUNT, of_pair[both // size])),
        }
        left = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0)
        arrays = {"left": left}
        for name, level in levels.items():
            b = level.begins
            arrays |= {f"{name}.{k}": v for k, v in (("low", b.low), ("high", b.high), ("ones", b.ones), ("next", level.successors), ("codes", level.codes))}
        m = mapped(arrays)
        return cls(*(
            Level(EliasFano(m[f"{n}.low"], m[f"{n}.high"], m[f"{n}.ones"], level.begins.shift), m[f"{n}.next"], m[f"{n}.codes"], 10**level.book)
            for n, level in levels.items()
        ), m["left"])

    def shares(self, context: np.ndarray, before: np.ndarray, word: np.ndarray, divided: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability is the first value plus the second times that of the word alone.

        ``divided`` has the shares of ``Divided`` for pairs and for words, which stand for those counted here.
        """
        found = lambda level, rows, none: np.where(rows >= 0, level.score(rows), none) if len(level.codes) else np.full(len(rows), none)
        pair = self.before.find(context, before)
        levels = [
            (found(self.after_both, self.after_both.find(pair, word), 0.0), found(self.before, pair, 1.0)),
            (found(self.after, self.after.find(context, word), 0.0), self.left[context]),
        ]
        for (own, left), (rows, whole_own, whole_left) in zip(levels, divided):
            own[rows], left[rows] = whole_own, whole_left
        (own, left), (shorter, left_by_both) = levels
        return own + left * shorter, left * left_by_both


def scorer(known: Words, divided: Divided) -> Callable[[pa.Table], pa.Table]:
    """Builds a piece of the trie from all its tokens and looks them up: ``range, sums`` for each range of texts.

    Rows without ``texts`` hold keys and training counts of what follows divided contexts.

    ``sums`` holds, compressed, each text's row number, flag for an id, tokens, id, known words, base score and score.
    """

    def score(piece: pa.Table) -> pa.Table:
        frequent = len(known.keys)
        told = piece.filter(pc.is_null(piece.column("texts")))
        piece = piece.filter(pc.is_valid(piece.column("texts")))
        followers = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(restored(c.as_py(), np.uint64), dtype=np.uint64) for c in told.column("others"))])
        counts = np.concatenate([np.zeros(0, np.int64), *(restored(c.as_py(), np.int64) for c in told.column("tokens"))])
        order = np.argsort(followers)
        followers, counts = followers[order], counts[order]
        lists, tokens, about, offset = [], [], [], 0
        for others, numbers, texts in zip(*(piece.column(c) for c in ("others", "tokens", "texts"))):
            lists.append(np.cumsum(restored(others.as_py(), np.uint64), dtype=np.uint64))
            numbers = restored(numbers.as_py(), np.uint32).reshape(3, -1).astype(np.int64)
            numbers[numbers >= frequent] += offset
            tokens.append(numbers)
            about.append(restored(texts.as_py(), np.int64).reshape(6, -1))
            offset += len(lists[-1])
        keys, at = np.unique(np.concatenate(lists), return_inverse=True)
        context, before, word = np.concatenate([np.arange(frequent), at + frequent])[np.concatenate(tokens, axis=1)]
        row, flags, n, doc_id, n_known, base = np.concatenate(about, axis=1)
        del lists, tokens, about, at
        size = frequent + len(keys)
        order = np.argsort(context * size + before)  # lookups of neighbours are faster
        context, before, word, text = context[order], before[order], word[order], np.repeat(np.arange(len(row)), n)[order]
        learned = (flags & 1 == 1)[text]
        trie = Trie.of(context[learned], before[learned], word[learned], size)

        # every other word is the context of one token more, the next one, so its count is known here
        rare = context >= frequent
        rare[rare] = keys[context[rare] - frequent] != START
        count = np.bincount(context[rare & learned], minlength=size)[context[rare]]
        n_known = n_known + np.bincount(text[rare], count > 0, minlength=len(row)).astype(np.int64)
        base = base.view(np.float64) + np.bincount(text[rare], np.log10(count + 1), minlength=len(row))

        alone = np.append(known.alone, np.full(len(keys), known.others))
        names = np.append(known.keys[np.argsort(known.ranks)], keys)
        total = np.zeros(len(row))
        for begin in range(0, len(word), 1 << 18):
            some = slice(begin, begin + (1 << 18))
            after, first, last = names[context[some]], names[before[some]], names[word[some]]
            whole = [divided.shares(c, last, followers, counts) for c in (mixed(first, after) | PART, after)] if len(divided.keys) else ()
            own, rest = trie.shares(context[some], before[some], word[some], whole)
            total += np.bincount(text[some], np.log10(own + rest * alone[word[some]]), minlength=len(row))
        # nine digits of a sum are enough and take half the room
        total = (total.view(np.int64) >> 22) << 22
        sums = np.stack([row, flags >> 1, n, doc_id, n_known, base.view(np.int64), total])
        order = np.argsort(row, kind="stable")
        ranges = row[order] >> RANGE
        parts = np.split(order, np.flatnonzero(np.diff(ranges)) + 1)
        return pa.table({"range": pa.array([int(row[p[0]] >> RANGE) for p in parts]), "sums": pa.array([squeezed(sums[:, p].ravel()) for p in parts], pa.binary())})

    return score


TOTALS = "doc_id long, n_tokens long, n_known long, base double, score double"


def add_up(sums: pa.Table) -> pa.Table:
    """One row for each text of a range (``TOTALS``) from what all pieces say of it."""
    whole, real = np.zeros((4, 1 << RANGE), dtype=np.int64), np.zeros((2, 1 << RANGE))
    for some in sums.column("sums"):
        values = restored(some.as_py(), np.int64).reshape(7, -1)
        at = values[0] & ((1 << RANGE) - 1)
        for totals, parts in ((whole, values[1:5]), (real, values[5:].view(np.float64))):
            for total, part in zip(totals, parts):
                np.add.at(total, at, part)
    there = whole[1] > 0
    has_id, n_tokens, doc_id, n_known = whole[:, there]
    columns = [pa.array(doc_id, mask=has_id == 0), pa.array(n_tokens), pa.array(n_known), *(pa.array(r) for r in real[:, there])]
    return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base", "score"])


def lowest_count(counts: DataFrame, limit: int) -> int:
    """The lowest training count whose words, with all more frequent ones, fit into ``limit``."""
    sizes = counts.groupBy("trained").agg(F.count("*").alias("rows")).orderBy(F.desc("trained")).toArrow()
    fitting = sizes.column("trained").to_numpy()[np.cumsum(sizes.column("rows").to_numpy()) <= limit]
    return int(fitting[-1]) if len(fitting) else 1 << 62


def score_texts(docs: DataFrame, trained: Column, max_words: int = WORDS, context: int = CONTEXT, piece: int = PIECE) -> DataFrame:
    """Log10 probabilities of all texts by a model of those where ``trained`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is that of
    single words with one added to every count, ``score`` the model's. A NULL or empty text has one
    token, its end. Repeated rows each give a row. Ids are integers or NULL. Columns but ``doc_id``,
    ``text`` and those in ``trained`` are not read. ``max_words`` is how many words have a probability of
    their own. ``context``, the size at which frequent contexts are divided, and ``piece`` bound a task's memory;
    neither changes what a word's probability after others is.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("part"),
        F.coalesce(trained, F.lit(False)).alias("trained"), "text",
    )
    counted = texts.select("trained", "text").mapInArrow(count_tokens, "pair boolean, key long, n long, trained long")
    counted = counted.groupBy("pair", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")).checkpoint()
    counts = counted.where(~F.col("pair") & (F.col("trained") > 0))
    once, twice = (F.count(F.when(F.col("trained") == k, 1)) for k in (1, 2))
    total, types, ones, twos = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*"), once, twice).first()
    # unseen words: their mass by Good-Turing, their number by Chao's estimate
    mass = min(max(ones, 1) / max(total, 1), 0.5)
    unseen = max(ones * ones / (2 * max(twos, 1)), 1)

    arrays = lambda rows: [c.to_numpy() for c in rows.toArrow().columns]
    own = (F.col("trained") >= lowest_count(counts, max_words)) | (F.col("n") > context) | (F.col("key") == END_KEY)
    keys, n = arrays(counts.where(own).select("key", "trained"))
    by_count = np.lexsort((keys, -n))
    keys, n = keys[by_count].view(np.uint64), n[by_count]
    order = np.argsort(keys)
    alone = n * ((1 - mass) / max(total, 1))
    known = Words(keys[order], order, n, alone, (1 - alone.sum()) / (types - len(n) + unseen))

    often = counted.where(F.col("n") > context)
    hot, n = arrays(often.where(~F.col("pair")).select("key", "n"))
    order = np.argsort(hot.view(np.uint64))
    pair_parts = np.ones(PAIRS, dtype=np.uint64)
    pairs, pair_n = arrays(often.where("pair").select("key", "n"))
    pair_parts[pairs] = -(-pair_n // context)
    size = counted.where(~F.col("pair")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    division = Division(hot.view(np.uint64)[order], (-(-n[order] // context)).astype(np.uint64), pair_parts, -(-size // piece) or 1)

    sent = spark.sparkContext.broadcast(division), spark.sparkContext.broadcast(known)
    pieces = texts.mapInArrow(lambda batches: sender(*(s.value for s in sent))(batches), "piece long, others binary, tokens binary, texts binary")
    divided = Divided(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    if len(hot):
        asked = texts.mapInArrow(lambda batches: asker(sent[0].value)(batches), "share long, contexts binary, followers binary, counts binary")
        answers = asked.groupBy("share").applyInArrow(answer, ANSWERS).checkpoint()
        contexts, seen, kinds = arrays(answers.where("piece IS NULL").groupBy("context").agg(F.sum("seen"), F.sum("kinds")))
        order = np.argsort(contexts.view(np.uint64))
        divided = Divided(contexts.view(np.uint64)[order], seen[order], kinds[order])
        told = answers.where("piece IS NOT NULL").select("piece", "others", "tokens", F.lit(None).cast("binary").alias("texts"))
        pieces = pieces.unionByName(told)
    whole = spark.sparkContext.broadcast(divided)
    sums = pieces.groupBy("piece").applyInArrow(lambda tokens: scorer(sent[1].value, whole.value)(tokens), "range long, sums binary")
    return sums.groupBy("range").applyInArrow(add_up, TOTALS).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"), "score",
    )


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    doc_id = F.col("doc_id")
    scores = score_texts(table(spark, root, "documents"), doc_id.isNotNull() & ~held_out(doc_id, 7))
    return scores.select("doc_id", held_out(doc_id, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
