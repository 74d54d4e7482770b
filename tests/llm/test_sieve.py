"""Test probe resolution against key and context counts computed in plain Python."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df
from tests.support import collect_sorted
from tillhouse.llm.repeats.sieve import REPEATED, VARIED, Probes, resolve_probes
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.words import mix64


@pytest.mark.parametrize(
    "n_probes", [0, 6 * 10**12], ids=["few buckets", "a bucket per key"]
)
def test_probe_states_are_independent_of_bucket_count(spark, n_probes):
    def build_probes(batch):
        keys, contexts = (
            mix64(batch[name].to_numpy().astype("u8")) for name in ("key", "context")
        )
        return Probes(
            keys, contexts, np.zeros(len(batch), "u1"), {"n": batch["n"].to_numpy()}
        )

    def build_result(metadata, states):
        return pa.table({"n": metadata["n"], "state": states.astype(np.int32)})

    rng = random.Random(0)
    contexts_by_key = defaultdict(list)
    rows = [
        (n, rng.randrange(500) if n % 3 else 0, rng.randrange(2), "")
        for n in range(900)
    ]
    for _, key, context, _ in rows:
        contexts_by_key[key].append(context)
    expected = [
        (
            n,
            REPEATED * (len(contexts_by_key[key]) > 1)
            | VARIED * (len(set(contexts_by_key[key])) > 1),
        )
        for n, key, _, _ in rows
    ]
    ship_library(spark)
    df = create_df(spark, "n long, key long, context long, text string", rows)
    assert (
        collect_sorted(
            resolve_probes(
                df, n_probes, build_probes, build_result, "n long, state int"
            )
        )
        == expected
    )
