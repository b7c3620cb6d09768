"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from crowdtape.llm.tokenizing import resolve_tokenizer_path

SYLLABLES = "ta ne ri mo su ka len dor vi pe an ur el os".split()
SHORT_WORDS = "the of and to in a is".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = []
    for _ in range(num_words):
        word = (
            rng.choice(SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + rng.choice([".", ","] + [""] * 14))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n  "),
    (4, "one"),
    (5, "Twice the same row, delivered again."),
    (5, "Twice the same row, delivered again."),
    (6, "One id"),
    (6, "with two different texts"),
    (None, "A text that has lost its id somewhere."),
    (-7, "It's <|endoftext|> ÉCOLE é 日本語のテキスト 🙂  \n\n x\x00y"),
    (2**62, "z" * 30_000),
    (8, generate_text(180_000, 1)),
]


def make_documents_df(spark, rows, clashing=()):
    """Create a DataFrame of (doc_id, text) rows, plus a dummy column per name in `clashing` to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({name: lit("extra") for name in clashing})


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    """Decode a binary value into token IDs, stored as little-endian uint32."""
    return np.frombuffer(data, "<u4").tolist()
