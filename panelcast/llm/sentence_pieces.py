"""SentencePiece encoding and decoding of whole texts, also of single giant ones, on many machines.

A sequence of BPE pieces is the encoding of its text exactly if each neighbouring pair is the
encoding of its own two pieces. So a giant text can be cut anywhere. The state at a cut is the piece
that covers the character before it. Each chunk yields a matrix from the states at its left cut
to those at its right one, with 0 where allowed pieces lead from one to the other and minus
infinity elsewhere. Max-plus products join the matrices in any grouping; they leave one state at
each cut, and every chunk then traces its own pieces back.

Other texts are encoded by the library, word by word, each distinct word once in a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.memory import lean_batches, lean_groups
from panelcast.llm.spans import slices

WORD = re.compile(r"(?<=[^\s▁])(?= [^\s▁])")
REMEMBERED = 500_000
NEVER = -np.inf


class Pieces:
    """A model file's pieces and which of them may stand side by side."""

    def __init__(self, path: str):
        self.plain = SentencePieceProcessor(model_file=path)
        ids = range(self.plain.get_piece_size())
        self.known = {self.plain.id_to_piece(i).replace("▁", " ") for i in ids if not (self.plain.is_control(i) or self.plain.is_byte(i) or self.plain.is_unknown(i))}
        self.longest = max(map(len, self.known))
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def bare(self, text: str) -> list[int]:
        """The ids of a text without the blank that the model puts first; it joins nothing across a line feed."""
        return self.plain.encode("\n" + text)[2:]

    def side_by_side(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            ids = self.bare(left) + self.bare(right)
            found = self.pairs[left, right] = self.bare(left + right) == ids
        return found

    def is_piece(self, text: str) -> bool:
        return text in self.known or len(text) == 1  # a character without a piece becomes bytes

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        if not text:
            return b""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        first, *rest = WORD.split(text)
        parts = [first, *(w[1:] for w in rest)]
        if new := list({w for w in parts if w not in self.words}):
            self.words.update(zip(new, (np.array(i, np.int32).tobytes() for i in self.plain.encode(new, num_threads=1)), strict=True))
        return b"".join(map(self.words.__getitem__, parts))

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """The pieces (first character, end) that cover the character before a cut; at the start of the text, none."""
        if cut == 0:
            return [(0, 0)]
        ends = lambda a: range(cut, min(len(text), a + self.longest) + 1)
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in ends(a) if self.is_piece(text[a:b])]

    def paths(self, text: str, entry: tuple[int, int], stop: int, like: dict[int, int] | None = None) -> tuple[dict[int, int], bool]:
        """For each place up to `stop` where a piece can end after the entry piece, where that piece begins.

        Stops early, with True, once it runs the same way as `like` for the length of a piece.
        """
        begins = {entry[1]: entry[0]}
        same = 0
        for end in range(entry[1] + 1, stop + 1):
            for a in range(max(entry[1], end - self.longest), end):
                if a in begins and self.is_piece(text[a:end]) and (begins[a] == a or self.side_by_side(text[begins[a] : a], text[a:end])):
                    begins[end] = a
                    break
            same = same + 1 if like is not None and like.get(end) == begins.get(end) else 0
            if same > 2 * self.longest:
                return begins, True
        return begins, False

    def leads_to(self, text: str, begins: dict[int, int], entry: tuple[int, int], state: tuple[int, int]) -> bool:
        """Can the piece `state` follow the pieces in `begins`?"""
        a, b = state
        return state == entry or (a in begins and a >= entry[1] and (begins[a] == a or self.side_by_side(text[begins[a] : a], text[a:b])))

    def matrix(self, text: str, left: int, right: int) -> np.ndarray:
        """0 where the pieces between two cuts can lead from a left state to a right one, else minus infinity."""
        entries, exits = self.states(text, left), self.states(text, right)
        out = np.full((len(entries), len(exits)), NEVER)
        like, row = None, None
        for i, entry in enumerate(entries):
            begins, joined = self.paths(text, entry, right, like)
            if joined:
                out[i] = row
                continue
            out[i] = [0.0 if self.leads_to(text, begins, entry, e) else NEVER for e in exits]
            if like is None and (out[i] == 0).any():
                like, row = begins, out[i]
        return out

    def trace(self, text: str, left: int, right: int, entry: int, exit_: int) -> bytes:
        """The ids of the pieces after the entry piece up to and with the exit piece."""
        first, last = self.states(text, left)[entry], self.states(text, right)[exit_]
        if first == last:
            return b""
        begins, _ = self.paths(text, first, last[0])
        pieces, at = [text[last[0] : last[1]]], last[0]
        while at > first[1]:
            pieces.append(text[begins[at] : at])
            at = begins[at]
        return b"".join(np.array(self.bare(p), np.int32).tobytes() for p in reversed(pieces))


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).max(1)


def states_at_cuts(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the one path through all matrices. The last matrix ends in the text's last piece."""
    after = [np.zeros((matrices[-1].shape[1], 1))]
    for m in reversed(matrices):
        after.append(max_plus(m, after[-1]))
    after.reverse()
    path = [0]
    for m, rest in zip(matrices, after[1:], strict=True):
        path.append(int(np.argmax(m[path[-1]] + rest[:, 0])))
    return path


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_giants(texts: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """(text_key, ids) of distinct giant texts, whose chunks are worked on as rows of their own."""
    margin = 64
    # the model puts a blank before every text, and its sign for a blank is one too
    whole = texts.select(F.xxhash64("text").alias("text_key"), F.concat(F.lit(" "), F.translate("text", "▁", " ")).alias("text")).dropDuplicates(["text_key"])
    size = F.length("text")
    rows = whole.select("text_key", "text", size.alias("size"), F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))).alias("k"))
    begin = F.greatest(F.lit(0), F.col("k") * chunk - margin)
    rows = rows.select("text_key", "k", (F.col("k") * chunk - begin).alias("left"), (F.least("size", (F.col("k") + 1) * chunk) - begin).alias("right"), F.substring("text", begin + 1, F.lit(chunk + 2 * margin)).alias("part"), ((F.col("k") + 1) * chunk >= F.col("size")).alias("last"))
    rows = rows.repartition("text_key", "k")

    def transfer(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for table in tables:
            out = []
            for r in table.to_pylist():
                m = pieces.matrix(r["part"], r["left"], r["right"])
                out.append({"text_key": r["text_key"], "k": r["k"], "height": m.shape[0], "matrix": m.tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("text_key", pa.int64()), ("k", pa.int32()), ("height", pa.int32()), ("matrix", pa.binary())]))

    def combine(table: pa.Table) -> pa.Table:
        own = table.sort_by("k").to_pylist()
        path = states_at_cuts([np.frombuffer(r["matrix"]).reshape(r["height"], -1) for r in own])
        return pa.table({"text_key": table.column("text_key"), "k": pa.array([r["k"] for r in own], pa.int32()), "entry": pa.array(path[:-1], pa.int32()), "leave": pa.array(path[1:], pa.int32())})

    def trace(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for table in tables:
            ids = [np.frombuffer(pieces.trace(r["part"], r["left"], r["right"], r["entry"], r["leave"]), np.int32) for r in table.to_pylist()]
            yield pa.RecordBatch.from_arrays([table.column("text_key"), table.column("k"), pa.array(ids, pa.list_(pa.int32()))], ["text_key", "k", "ids"])

    cuts = rows.mapInArrow(lean_batches(transfer), "text_key long, k int, height int, matrix binary").groupBy("text_key").applyInArrow(lean_groups(combine), "text_key long, k int, entry int, leave int")
    traced = rows.join(cuts, ["text_key", "k"]).mapInArrow(lean_batches(trace), "text_key long, k int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("k", "ids")))
    return traced.groupBy("text_key").agg(F.flatten(F.transform(in_order, lambda x: x.ids)).alias("ids"))


def encode(docs: DataFrame, model_file: str, giant: int = 100_000, chunk: int = 8192) -> DataFrame:
    """Per document: doc_id and ids, the same that the library gives for the whole text.

    Texts of over `giant` characters are encoded chunk by chunk. A null text has null ids, an
    empty one none. Repeated rows each give a row; an empty table gives an empty result.
    """

    def whole(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for table in tables:
            for batch in slices(table, 1):
                ids = [None if t is None else pieces.encode(t) for t in batch.column(1).to_pylist()]
                cut = np.concatenate([[0], np.cumsum([len(i or b"") // 4 for i in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cut, values, mask=pa.array([i is None for i in ids]))], ["doc_id", "ids"])

    own = docs.select(F.col("doc_id").cast("long"), "text")
    is_giant = F.coalesce(F.length("text") > giant, F.lit(False))
    giants = own.where(is_giant)
    done = encode_giants(giants.select("text"), model_file, chunk)
    long_ = giants.select("doc_id", F.xxhash64("text").alias("text_key")).join(done, "text_key").select("doc_id", "ids")
    return own.where(~is_giant).mapInArrow(lean_batches(whole), "doc_id long, ids array<int>").unionByName(long_)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of encode() with the text that their ids stand for (null ids: null).

    It is the encoded text, except that the model's own sign for a blank, U+2581, comes back as a blank.
    """

    def restore(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = _pieces(model_file).plain
        for table in tables:
            for at in range(0, table.num_rows, 32):
                batch = table.slice(at, 32)
                ids = batch.column(1).to_pylist()
                texts = plain.decode([i or [] for i in ids]) if ids else []
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(lean_batches(restore), "doc_id long, ids array<int>, text string")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_and_decoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids, and text_sha256 of what the ids decode to."""
    return decode(encode(docs, model_file), model_file).select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256"))


def sentence_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, and a digest of the text that they decode to."""
    return encoded_and_decoded(spark.read.parquet(f"{base_dir}/documents.parquet"), model_path())
