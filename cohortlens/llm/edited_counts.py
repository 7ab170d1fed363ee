"""Token counts that follow edits without encoding whole texts again.

A text is kept as its pre-tokens under a segment tree of their lengths and
token counts. An edit finds its place by walking down the tree, encodes only
the pre-tokens it touches and those whose end it can move, and updates the
sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import PRE_TOKEN, loaded
from cohortlens.llm.tables import set_aside

Edit = tuple[int, int, str]  # characters from start to end become the string

#: Mail and network addresses, credentials and long numbers.
PRIVATE = re.compile(
    r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+(?:\+[\w.+-]*+@[\w-]+(?:\.[\w-]+)+)*|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.])"
    r"|(?<=password=)\S+|(?<!\w)\+?\d[\d -]{7,}\d(?!\w)")
#: Every match of ``PRIVATE`` holds one of these or follows it; most texts have none.
HINT = re.compile(r"[@=\d]")


class CountTree:
    """Pre-tokens of one text with sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self._count = count
        self._pieces = PRE_TOKEN.findall(text)
        self._leaves = 1 << max(len(self._pieces) - 1, 0).bit_length()
        blank = [0] * (self._leaves - len(self._pieces))
        self._chars = [0] * self._leaves + [len(p) for p in self._pieces] + blank
        self._tokens = [0] * self._leaves + [count(p) for p in self._pieces] + blank
        self._pieces += [""] * len(blank)
        self.encoded = 0  # characters encoded again since
        for i in range(self._leaves - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self._chars[i] = self._chars[2 * i] + self._chars[2 * i + 1]
        self._tokens[i] = self._tokens[2 * i] + self._tokens[2 * i + 1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    def text(self) -> str:
        return "".join(self._pieces)

    def _first_reaching(self, at: int) -> tuple[int, int]:
        """The first leaf that ends at character ``at`` or later, and where it starts."""
        i, start = 1, 0
        while i < self._leaves:
            i *= 2
            if start + self._chars[i] < at:
                start += self._chars[i]
                i += 1
        return i - self._leaves, start

    def _put(self, leaf: int, piece: str, tokens: int) -> None:
        self._pieces[leaf] = piece
        i = leaf + self._leaves
        self._chars[i], self._tokens[i] = len(piece), tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def replace(self, start: int, end: int, by: str) -> None:
        """Apply one edit. Ends beyond the text are taken as its end."""
        end = min(max(end, start), self._chars[1])
        start = min(max(start, 0), end)
        # "'ll" splits off only as a whole, so a pre-token that ends just before the edit may change
        first, begins = self._first_reaching(start - 1)
        last, ends = first, begins
        changed = ""
        while last < self._leaves and ends < end:
            changed += self._pieces[last]
            ends += len(self._pieces[last])
            last += 1
        if last == first:
            changed, ends, last = self._pieces[first], begins + len(self._pieces[first]), first + 1
        changed = changed[:start - begins] + by + changed[end - begins:]
        # take in what follows until a boundary falls where one was before
        step = 2
        while True:
            ahead = "".join(self._pieces[last:last + step])
            boundaries, at = {0}, 0
            for piece in self._pieces[last:last + step]:
                at += len(piece)
                boundaries.add(at)
            done = last + step >= self._leaves
            found, at = [], 0
            for match in PRE_TOKEN.finditer(changed + ahead):
                if match.end() + 1 >= len(changed) + len(ahead) and not done:
                    break  # its end is not certain yet
                found.append(match.group())
                at = match.end()
                if at >= len(changed) and at - len(changed) in boundaries and (
                        at + 2 < len(changed) + len(ahead)):
                    break
            else:
                if done:
                    at = len(changed) + len(ahead)
            if found and at >= len(changed) and at - len(changed) in boundaries or done:
                break
            step *= 2
        taken = at - len(changed)
        while taken > 0 and last < self._leaves:
            taken -= len(self._pieces[last])
            last += 1
        self.encoded += sum(map(len, found))
        # one pre-token a leaf where they fit, so that the next edit nearby finds short leaves again
        each = -(-len(found) // (last - first)) or 1
        for i, leaf in enumerate(range(first, last)):
            part = found[i * each:(i + 1) * each]
            if part or self._pieces[leaf]:
                self._put(leaf, "".join(part), sum(map(self._count, part)))


def redactions(text: str) -> Iterable[Edit]:
    """Edits that replace private data, last first so that earlier places stay valid."""
    if not HINT.search(text):
        return []
    return [(m.start(), m.end(), "[private]") for m in PRIVATE.finditer(text)][::-1]


def edited_counts(documents: DataFrame, vocabulary_path: str | Path,
                  edits: Callable[[str], Iterable[Edit]] = redactions,
                  text: str = "text") -> DataFrame:
    """``documents`` with token counts before and after the edits of each text.

    Adds ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and ``n_encoded_again``
    (characters that edits had encoded again), in place of columns of these
    names. Edits apply in the order given. NULL texts count as empty ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_text(encoding="utf-8"))
    names = ["n_tokens", "n_edits", "n_tokens_edited", "n_encoded_again"]

    @F.arrow_udf("struct<" + ", ".join(f"{n} long" for n in names) + ">")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(shared.value)
        for texts in batches:
            rows = []
            for value in texts:
                value = value.as_py() or ""
                planned = list(edits(value))
                if not planned:
                    n = bpe.count(value)
                    rows.append((n, 0, n, 0))
                    continue
                tree = CountTree(value, bpe.count_piece)
                before = tree.tokens
                for edit in planned:
                    tree.replace(*edit)
                rows.append((before, len(planned), tree.tokens, tree.encoded))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    documents, renamed = set_aside(documents.drop(*names), "counted")
    return (documents.withColumn("counted", count(text)).select(*documents.columns, "counted.*")
            .withColumnsRenamed(renamed))
