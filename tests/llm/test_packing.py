import os
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from pyspark.sql.functions import col
from tokenizers import Tokenizer

from carrel.llm.packing import pack_documents, pack_items, compute_training_costs
from carrel.llm.queries import SEQUENCE_COSTS, packed_sequences
from carrel.llm.tokens import token_count
from carrel.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import read_records, collect_sorted_tuples


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def contiguous_end_offset(chunks):
    """Assert that the (start, length) chunks run from 0 with no gaps or overlaps, and return the end offset."""
    starts, lengths = zip(*sorted(chunks))
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    return sum(lengths)


def assert_valid_packing(rows, sizes, costs):
    """Assert that each token is packed exactly once and each sequence uses the shortest length that fits.

    Return the packing efficiency: the fraction of total sequence capacity filled with tokens.
    """
    by_sequence = defaultdict(list)
    by_document = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id, row.sequence_length, row.sequence_tokens].append(
            (row.offset, row.piece_tokens)
        )
        by_document[row.doc_id, row.copy].append((row.piece_start, row.piece_tokens))
    for (_, length, num_tokens), chunks in by_sequence.items():
        assert contiguous_end_offset(chunks) == num_tokens and length == min(
            capacity for capacity in costs if capacity >= num_tokens
        )
    assert Counter(
        (doc_id, contiguous_end_offset(chunks))
        for (doc_id, _), chunks in by_document.items()
    ) == Counter(sizes)
    return sum(key[2] for key in by_sequence) / sum(key[1] for key in by_sequence)


def test_uses_best_fit_and_shrinks_bins_to_their_load():
    assert pack_items([6, 5, 4, 3, 1], {10: 10}).bins == [0, 1, 0, 1, 1]
    assert pack_items([8, 7, 6, 3], {4: 5, 8: 9, 16: 16}).lengths == [16, 8, 4]
    assert pack_items([9, 7, 3], {4: 5, 8: 9, 16: 16}).lengths == [16, 4]


def test_chooses_sequence_lengths_by_total_cost():
    assert pack_items([5, 5, 5], {8: 8, 16: 17}).lengths == [16]
    assert pack_items([5, 5, 5], {8: 8, 16: 30}).lengths == [8, 8, 8]


def test_handles_edge_cases_and_skew_regardless_of_partitioning(spark):
    rng = Random(10)
    costs = compute_training_costs([16, 32, 64], overhead=1)
    sizes = (
        [(doc_id, rng.randint(1, 70)) for doc_id in range(600)]
        + [(-1, 9)] * 300
        + [(None, 5), (600, 64), (601, 10_000)]
    )
    docs = with_conflicting_columns(
        create_small_df(
            spark, [*sizes, (602, 0), (603, None), (604, -2)], "doc_id long, n int"
        )
    )
    packed_df, repacked_df = (
        pack_documents(df, col("n"), costs, pieces_per_shard=300)
        for df in (docs, docs.repartition(5))
    )
    assert assert_valid_packing(packed_df.collect(), sizes, costs) > 0.97
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(repacked_df)
    assert pack_documents(docs.limit(0), col("n"), costs).collect() == []


def test_token_counts_match_full_text_tokenization(spark):
    rng = Random(11)
    fragments = [
        "a",
        "the",
        "'s",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "1",
        ".",
        "é",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_text(rng, 50_000),
        *("".join(rng.choices(fragments, k=n % 12)) for n in range(3000)),
    ]
    counts_df = documents(spark, texts).select("doc_id", token_count("text"))
    assert collect_sorted_tuples(counts_df) == list(
        enumerate(reference_token_counts(texts))
    )


def test_query_produces_valid_and_efficient_packing(spark, medium):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_records(medium, "documents"))
    )
    sizes = zip(ids, reference_token_counts(texts))
    assert (
        assert_valid_packing(
            packed_sequences(spark, medium).collect(), sizes, SEQUENCE_COSTS
        )
        > 0.97
    )
