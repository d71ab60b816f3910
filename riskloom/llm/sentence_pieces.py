"""SentencePiece encoding with a max-plus scan, and decoding. Token ids match the SentencePiece library.

No piece spans two words, so a task runs each distinct word in a slice of texts through the lattice only once. Very
long documents are split into sections at fixed offsets, even mid-word, and distributed across the cluster. Each section
yields a transfer matrix, and a scan over a document's matrices determines the state at every section boundary. The
sections are then backtraced independently and their token ids are concatenated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.errors import InvalidDataError
from riskloom.llm.max_plus import (
    BREAK_STATE,
    CHUNK_SIZE,
    Lattice,
    Matrix,
    WordSegments,
    decode_boundary_states,
    multiply,
)
from riskloom.llm.piece_model import SPACE_MARK, PieceModel
from riskloom.llm.tasks import (
    apply_sliced,
    map_batches,
    iter_array_slices,
    iter_slices_by_size,
)
from riskloom.llm.text import null_to_empty
from riskloom.sources import files
from riskloom.sources.scratch import materialize

SLICE_BYTES = 6 << 20
CHARACTERS_PER_BATCH = 1 << 17
# Synthetic input that detects models that normalize case, width or whitespace, or don't segment with BPE merges.
PROBE_TEXT = (
    "  Unsegmentable ﬁrst\tLINE\nＡé́  antidisestablishmentarianisms 1234 \U0001f9ea "
)


def _normalize_text(text: Column) -> Column:
    """Convert non-empty text to model input: repair UTF-8, replace space marks with spaces and prepend a space."""
    normalized = F.replace(F.make_valid_utf8(text), F.lit(SPACE_MARK), F.lit(" "))
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), normalized)).otherwise("")


def _encode_words(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode normalized texts that start and end at a word break. A word is the span between consecutive breaks."""
    _, text_offsets, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    if text_offsets[0] == text_offsets[-1]:
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.concatenate(
        [[True], model.breaks_between[data[:-1], data[1:]], [True]]
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    ).dictionary_encode()

    # Words that span multiple chunks need many lattice lanes, and proportionally more memory.
    lengths = pc.utf8_length(words.dictionary).to_numpy().astype(np.int64)
    encoded = []
    for part in iter_slices_by_size(
        lengths * np.where(lengths > CHUNK_SIZE, model.longest, 1), CHARACTERS_PER_BATCH
    ):
        ids, offsets = Lattice(
            model, WordSegments(words.dictionary[part].to_numpy(False).tolist())
        ).backtrace()
        encoded.append(pa.ListArray.from_arrays(offsets, ids))
    ids_by_word = pa.concat_arrays(encoded).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
        ids_by_word.values,
    )


@dataclass(frozen=True)
class _Section:
    """A document section, split into the words at its boundaries (``ends``) and the complete words between (``middle``)."""

    ends: WordSegments
    middle: str

    @classmethod
    def of(cls, before: str, text: str, after: str) -> "_Section":
        head_end = text.find(" ", len(text) - len(text.lstrip(" ")))
        if head_end < 0:
            return cls(
                WordSegments([before + text + after], len(before), len(after)), ""
            )
        tail_start = len(text[: text.rfind(" ")].rstrip(" "))
        words = [before + text[:head_end], text[tail_start:] + after]
        return cls(
            WordSegments(words, np.array([len(before), 0]), np.array([0, len(after)])),
            text[head_end:tail_start],
        )

    def transfer_matrix(self, model: PieceModel) -> Matrix:
        """Compute the transfer matrix, omitting the middle words because they add the same weight to every path."""
        return reduce(
            multiply,
            map(Lattice(model, self.ends).transfer_matrix, range(len(self.ends.texts))),
        )

    def backtrace(
        self,
        model: PieceModel,
        entry_state: int,
        exit_state: int,
        middle_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the ids of the pieces that start in this section, given the ids of its middle words."""
        inner_states = [BREAK_STATE] * (len(self.ends.texts) - 1)
        ids, offsets = Lattice(model, self.ends).backtrace(
            np.array([entry_state, *inner_states]),
            np.array([*inner_states, exit_state]),
        )
        return np.concatenate([ids[: offsets[1]], middle_ids, ids[offsets[1] :]])


def _iter_section_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[_Section]]]:
    """Yield size-bounded batch slices along with the sections built from their ``window`` column."""
    for batch in batches:
        for part in iter_array_slices(pc.list_element(batch["window"], 1), SLICE_BYTES):
            yield batch[part], [
                _Section.of(*window) for window in batch["window"][part].to_pylist()
            ]


def _decode_section_states(matrices: pa.Table) -> pa.Table:
    """Compute the entry and exit state of each section of one document."""
    matrices = matrices.sort_by("section")
    states = decode_boundary_states(
        matrices["matrix"].to_pylist(maps_as_pydicts="strict")
    )
    return (
        matrices.drop_columns("matrix")
        .append_column("entry", [states[:-1]])
        .append_column("exit", [states[1:]])
    )


@dataclass(frozen=True)
class Tokenizer:
    """SentencePiece encoder and decoder. Texts longer than ``section_length`` characters are split across tasks."""

    model: PieceModel
    section_length: int = 32_768

    def __post_init__(self) -> None:
        if self.section_length < self.model.longest:
            raise ValueError("A section must be at least as long as the longest piece.")

    @classmethod
    def load(cls, spark: SparkSession, path: str, **options: int) -> "Tokenizer":
        """Load a model from any Spark-supported file system and validate its encoding against the library's."""
        model_bytes = files.read_bytes(spark, path)
        model = PieceModel.parse(model_bytes)
        reference = SentencePieceProcessor(model_proto=model_bytes)
        if _encode_words(model, pa.array([f" {PROBE_TEXT}"]))[
            0
        ].as_py() != reference.encode(PROBE_TEXT):
            raise InvalidDataError(
                f"{path} is not a BPE model that leaves the text as it is."
            )
        return cls(model, **options)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null arrays count as empty, null ids are skipped and invalid ids decode as unknown."""
        model = self.model

        def decode_pieces(sequences: pa.Array) -> pa.Array:
            return model.decode(sequences)

        ids_or_empty = F.coalesce(ids, F.array()).cast("array<int>")
        return apply_sliced(decode_pieces, ids_or_empty, "string")

    def _encode_whole(self, docs: DataFrame) -> DataFrame:
        model = self.model

        def encode_pieces(texts: pa.Array) -> pa.Array:
            ids = _encode_words(model, texts)
            matches_input = pc.equal(
                model.decode(ids), pc.utf8_slice_codeunits(texts, 1)
            )
            return pa.StructArray.from_arrays(
                [ids, matches_input], ["token_ids", "round_trip"]
            )

        schema = "token_ids array<int>, round_trip boolean"
        encoded = apply_sliced(
            encode_pieces, _normalize_text(docs.text), schema, SLICE_BYTES
        )
        round_trip = F.col("encoded.round_trip") & ~F.col("text").contains(SPACE_MARK)
        return docs.withColumn("encoded", encoded).select(
            "doc_id", "encoded.token_ids", round_trip.alias("round_trip")
        )

    def _sections(self, docs: DataFrame) -> DataFrame:
        """Split each ``row`` into sections, with context on both sides up to the maximum piece length."""
        parts = F.col("parts")
        overlap = F.lit(self.model.longest)

        def build_section(part: Column, i: Column) -> Column:
            before = null_to_empty(F.right(F.get(parts, i - 1), overlap))
            after = null_to_empty(F.left(F.get(parts, i + 1), overlap))
            return F.struct(
                i.alias("section"), F.array(before, part, after).alias("window")
            )

        section_texts = F.regexp_extract_all(
            _normalize_text(docs.text), F.lit(f"(?s).{{1,{self.section_length}}}"), 0
        )
        return docs.select("row", section_texts.alias("parts")).select(
            "row", F.inline_outer(F.transform(parts, build_section))
        )

    def _encode_in_sections(self, docs: DataFrame) -> DataFrame:
        model, keys = self.model, ["row", "section"]

        def compute_transfer_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sparse_matrix_type = pa.map_(pa.int32(), pa.map_(pa.int32(), pa.int32()))
            for batch, sections in _iter_section_slices(batches):
                matrices = [section.transfer_matrix(model) for section in sections]
                yield batch.select(keys).append_column(
                    "matrix", pa.array(matrices, sparse_matrix_type)
                )

        def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sections in _iter_section_slices(batches):
                middle_ids = _encode_words(
                    model, pa.array([section.middle for section in sections])
                ).to_numpy(False)
                section_inputs = zip(
                    sections,
                    batch["entry"].to_pylist(),
                    batch["exit"].to_pylist(),
                    middle_ids,
                )
                ids = [
                    section.backtrace(model, *args) for section, *args in section_inputs
                ]
                yield batch.select(keys).append_column(
                    "ids", pa.array(ids, pa.list_(pa.int32()))
                )

        # Materialize the row ids before using them so that task retries cannot change them.
        docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
        sections = self._sections(docs).repartition(*keys)
        matrices = map_batches(
            sections,
            compute_transfer_matrices,
            "row long, section int, matrix map<int, map<int, int>>",
        )
        states = matrices.groupBy("row").applyInArrow(
            _decode_section_states, "row long, section int, entry long, exit long"
        )
        section_tokens = map_batches(
            sections.join(states, keys),
            backtrace,
            "row long, section int, ids array<int>",
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("section", "ids")))["ids"]
        encoded = section_tokens.groupBy("row").agg(
            F.flatten(ordered_ids).alias("token_ids")
        )
        digests = docs.select("row", "doc_id", F.md5("text").alias("digest"))
        round_trip = F.md5(self.decode("token_ids")) == F.col("digest")
        return digests.join(encoded, "row").select(
            "doc_id", "token_ids", round_trip.alias("round_trip")
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's full text, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

        ``round_trip`` is true if the ids decode to the original text, which holds unless it contains U+2581, the
        model's space mark. Null or empty text yields no tokens, and merges with tied scores apply left to right. Null
        ids and duplicate rows are encoded individually, other columns are ignored, and empty input gives empty output.
        """
        docs = docs.select("doc_id", null_to_empty("text").alias("text"))
        is_long = F.length("text") > self.section_length
        encoded = self._encode_whole(docs.filter(~is_long)).union(
            self._encode_in_sections(docs.filter(is_long))
        )
        return encoded.select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            "token_ids",
            "round_trip",
        )
