"""Ids put together from word pieces against the library's ids of whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from paperdigest.llm.encoding import WordEncoder

# Made-up texts in which marks, case, white space or special strings meet.
TEXTS = [
    "", None, "A.", "It's.", "IT'S!?", "x'.", "J̌. ǰ.", "<|endoftext|>.", "<|ENDOFTEXT|> a", "a,b.", "1.", "a1. 1a.", "...",
    "a . b", "ß?! Σ. ΑΣ.", " a .\n\n b!! ", "don't. 's, it'll.'", "中文。a.", "_a_. a_.", "a\x00b. c", "#b&. $5%.", "a　 b", "Größe ÀÉÎ déjà vu Ÿ ×a÷", "x" * 300 + " MixedCase ſ",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), keep=5)
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(TEXTS, pa.string()))] == whole
