import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventforge.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = {5: "Hello, World!  it's 42\tdone", -3: None, 9: "", 2: "naïve é ́x a b\x1cc <|endoftext|> don't",
         7: "x" * 5000 + " y\n\n z" * 300, 8: "   ", 11: "Hello, World!  it's 42\tdone"}


# The second tokenizer keeps white space, so its texts can't be put together from words.
@pytest.mark.parametrize("shards, tokenizer", [(1, TOKENIZER), (3, TOKENIZER), (3, TOKENIZER.replace("word_bpe_49k", "byte_bpe_50k"))])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, shards, tokenizer):
    rows = [(k, v, "x") for k, v in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    manifest = token_files.write(docs, tokenizer, f"file://{tmp_path}", 2, shards=shards)
    got = {r.doc_id: r for r in token_files.read(manifest).collect()}
    tok, start = Tokenizer.from_file(tokenizer), 0
    for k in sorted(TEXTS):
        ids = [*tok.encode(TEXTS[k] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), crc), k
        start += len(ids)


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    got = token_files.read(token_files.write(docs, TOKENIZER, f"file://{tmp_path}/a", 2)).collect()
    assert sorted((r.doc_id is None, r.start) for r in got) == [(False, 4), (False, 6), (True, 0), (True, 1)]
    none = token_files.read(token_files.write(docs.limit(0), TOKENIZER, f"file://{tmp_path}/b", 2))
    assert none.collect() == [] and Path(tmp_path, "b").is_dir()
