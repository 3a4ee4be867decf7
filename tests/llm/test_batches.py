import pickle
import subprocess
import sys
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa

from paceline.llm import queries
from paceline.llm.batches import broadcast_model, slice_rows_by_bytes
from paceline.llm.deobfuscation import Decoder
from paceline.llm.token_counts import PrefixCounter
from paceline.llm.token_ids import TextEncoder
from paceline.llm.toxicity import CueMatcher, ToxicityModel

WORKER_SCRIPT = """
import pickle, sys, pyarrow as pa
sys.modules["paceline"] = None
encoder, counter, toxicity = pickle.load(sys.stdin.buffer)
texts = pa.array(["a hill"])
print(len(encoder.encode(texts)[0].as_py()), counter.tables(["a hill"])[0][-1])
print(toxicity.decoder.restore(texts)[0], toxicity.finder.uses("a hill"))
"""


def test_slices_cover_all_rows_and_end_after_oversized_text():
    texts = pa.array(["skipped", "ab", "", "c", "d" * 50, "e", ""])[1:]
    assert list(slice_rows_by_bytes(texts, 4)) == [slice(0, 4), slice(4, 6)]
    assert list(slice_rows_by_bytes(texts[:0])) == []


def test_broadcast_models_work_on_workers_without_package_installed():
    models = (
        TextEncoder(queries.tokenizer_path(queries.PACKING_TOKENIZER), 2),
        PrefixCounter(
            Path(queries.tokenizer_path(queries.COUNTING_TOKENIZER)).read_bytes()
        ),
        ToxicityModel(
            Decoder(np.zeros(2**20, np.float32)), CueMatcher([" hill"]), np.ones(1), 0.0
        ),
    )
    documents = mock.Mock(**{"sparkSession.sparkContext.broadcast": pickle.dumps})
    pickled = broadcast_model(documents, models)
    worker = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT], input=pickled, capture_output=True
    )
    assert worker.stdout.decode().splitlines() == [
        "12 2",
        "a hill [0]",
    ], worker.stderr.decode()
