"""Texts are encoded in calls whose answers stay small, whatever the text's length."""

from tokenizers import Tokenizer, models, pre_tokenizers

import numpy as np
import pyarrow as pa

from tariffline.llm.blocks import TextBlock
from tariffline.llm.encoding import TextEncoder


class Recorded:
    """A tokenizer that notes how many characters each call holds."""

    def __init__(self, tokenizer):
        self.tokenizer, self.sizes = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.sizes.append(sum(map(len, texts)))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_pieces_are_encoded_in_small_calls():
    words = [f"word{i}" for i in range(40_000)]
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0} | {w: i + 1 for i, w in enumerate(words)}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    encoder = TextEncoder(tokenizer.to_str())
    encoder._tokenizer = calls = Recorded(encoder._tokenizer)
    ids, offsets = encoder.encode(TextBlock(pa.array([" ".join(words), None, "word7 word7"])))
    assert np.array_equal(ids, [*range(1, 40_001), 8, 8]) and offsets.tolist() == [0, 40_000, 40_000, 40_002]
    assert max(calls.sizes) <= 1 << 16
