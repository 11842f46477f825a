"""Token counts of texts, from the token counts of their pre-tokens.

No piece of the vocabulary holds a character before a space, so the tokenizer never joins
text across the start of a run of spaces. What lies between two such starts, a pre-token,
can be counted alone. A lookup in two tiers does that where the text is: a broadcast table
holds the lengths of the pre-tokens that are frequent in the corpus, and each Python worker
encodes any other pre-token when it first meets it and remembers the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

SPACE = "▁"
AFTER_SPACE = re.compile(r" ( *[^ ]+| *$)")
# A pre-token is frequent from this share of all pre-tokens, so at most 1 / FREQUENT are.
FREQUENT = 1 / 20_000
# The longest pre-token of the table.
LONGEST = 64
# Text that a task may hold while it counts, and a worker while it encodes.
HELD_CHARACTERS = 20_000_000


def pre_tokens(text: str) -> list[str]:
    """The text cut before each run of spaces, each part without the first of them.

    The tokenizer puts a space before every text, which makes up for the one removed.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    return text.split(" ") if text[0] != " " and "  " not in text else AFTER_SPACE.findall(" " + text)


class TokenCounter:
    """Counts tokens with the lengths of known pre-tokens; new ones are encoded and remembered."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        # The tokenizer returns nothing for an empty text, but an empty pre-token is a space.
        self.frequent = frequent | {"": 1}
        self.lengths, self.held = dict(self.frequent), 0

    def __call__(self, text: str) -> int:
        parts = pre_tokens(text)
        new = list(set(parts).difference(self.lengths))
        if new:
            self.lengths.update(zip(new, map(len, self.encode(new, num_threads=1))))
            self.held += sum(map(len, new))
        count = sum(map(self.lengths.__getitem__, parts))
        if self.held > HELD_CHARACTERS:
            self.lengths, self.held = dict(self.frequent), 0
        return count


@lru_cache(maxsize=1)
def _worker_counter(tokenizer: Broadcast) -> TokenCounter:
    """The counter of this Python worker, kept from task to task."""
    return TokenCounter(*tokenizer.value)


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent pre-tokens of one task and, under null, the number of all its pre-tokens.

    When much is held, the rarer half goes; a frequent one may then be undercounted.
    """
    counts, total, held = Counter(), 0, 0

    for batch in batches:
        for text in batch.column(0).to_pylist():
            parts = pre_tokens(text)
            counts.update(parts)
            total, held = total + len(parts), held + len(text or "")
            if held > HELD_CHARACTERS:
                counts, held = Counter({part: n for part, n in counts.most_common(len(counts) // 2) if len(part) <= LONGEST}), 0
    found = {part: n for part, n in counts.items() if len(part) <= LONGEST and n >= total * FREQUENT}
    yield pa.RecordBatch.from_arrays([pa.array([None, *found], pa.string()), pa.array([total, *found.values()], pa.int64())], names=["part", "n"])


def load_tokenizer(docs: DataFrame, model_path: str, text_col: str = "text") -> Broadcast:
    """Broadcast a sentencepiece model with the lengths of the corpus's frequent pre-tokens.

    ``model_path`` is read on the driver. All texts are read once; each task passes on the
    pre-tokens that make up 1 / 20,000 of its own, and those with that share of the whole
    corpus, 20,000 at most, enter the table. A model whose pieces reach across spaces, or
    that rewrites texts before it cuts them, is an error.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces) or processor.normalize("ﬁ  ① ") != f"{SPACE}ﬁ{SPACE * 2}①{SPACE}":
        raise ValueError(f"{model_path} does not cut texts at their spaces alone")
    counted = stored(docs.select(F.col(text_col)).mapInArrow(_count_frequent, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")), "pre_tokens")
    total = counted.filter("part IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [r.part for r in counted.filter(F.col("part").isNotNull() & (F.col("n") >= total * FREQUENT)).collect()]
    lengths = dict(zip(frequent, map(len, processor.encode(frequent))))
    return docs.sparkSession.sparkContext.broadcast((model, lengths))


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """Tokens of a text without begin, end or other added tokens; 0 for null and empty texts.

    Control strings such as ``</s>`` inside a text count as the ordinary text they are.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _worker_counter(tokenizer)
        for batch in batches:
            yield pa.array(map(counter, batch.to_pylist()), pa.int64())

    return count(text)
