"""Tests for source mixing against a reference scheduler and its deviation bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from kith.llm import queries
from kith.llm.mixing import (
    MixSettings,
    mix_pieces,
    mix_sources,
    take_mix,
    tempered_weights,
)
from kith.runtime.session import create_small_dataframe
from tests.helpers import assert_rows, get_executed_plan, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def make_single_block_documents(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark, [(i, "text", source) for i, source in enumerate(sources)]
    )


def compute_reference_schedule(weights, num_slots):
    scheduled = Counter()
    for slot in range(num_slots):
        windows = {
            s: (math.floor(scheduled[s] / w), math.ceil((scheduled[s] + 1) / w))
            for s, w in weights.items()
        }
        _, source = min(
            (deadline, s)
            for s, (release, deadline) in windows.items()
            if release <= slot
        )
        yield slot, source, scheduled[source], *windows[source]
        scheduled[source] += 1


def test_every_prefix_is_within_one_block_of_targets(spark):
    # Scheduling by deadline alone would put the heavy source several blocks ahead of its target.
    shares = {"heavy": 50, "middle": 17} | {f"light{n:02}": 3 for n in range(11)}
    weights = {source: Fraction(share, 100) for source, share in shares.items()}
    docs = make_single_block_documents(
        spark, dict.fromkeys(shares, 20) | {"heavy": 400, "middle": 40}
    )
    mixed_df = mix_sources(
        docs,
        create_small_dataframe(spark, shares.items(), WEIGHT_SCHEMA),
        MixSettings(4, 100, 0),
    )
    assert mixed_df.count() == docs.count()

    actual = sorted(
        collect_rows(
            mixed_df.filter("in_mix").select(
                "slot", "source", "block", "release", "deadline"
            )
        )
    )
    *expected, unfilled_slot = compute_reference_schedule(weights, len(actual) + 1)
    assert actual == expected and unfilled_slot[1:3] == ("middle", 40)
    scheduled = Counter()
    for slot, source, _, release, deadline in actual:
        scheduled[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(scheduled[s] - weight * (slot + 1)) < 1 for s, weight in weights.items()
        )


def test_chunked_documents_stay_within_one_block_of_fractional_targets(spark):
    shares, block_size = {"a": 1, "b": 2, None: 4}, 10
    rows = [(i, "x" * (i * i % 700), list(shares)[i % 3]) for i in range(300)]
    rows += [(300, None, "a"), (301, "x" * 95, "unweighted")]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "border", "start", "length"
    )
    weights_df = create_small_dataframe(spark, shares.items(), WEIGHT_SCHEMA)
    columns = ("doc_id", "start", "length", "source", "slot", "in_mix")
    chunks = collect_rows(
        mix_pieces(docs, weights_df, MixSettings(block_size, 100, 0)).select(*columns)
    )

    doc_offsets, slot_lengths = Counter(), Counter()
    for doc_id, start, length, source, slot, in_mix in sorted(chunks):
        assert start == doc_offsets[doc_id] and (slot is None) == (
            source == "unweighted"
        )
        doc_offsets[doc_id] += length
        slot_lengths.update({(slot, source): length} if in_mix else {})
    assert doc_offsets == {i: len(text or " ") for i, text, _ in rows}
    assert (
        sorted(slot for slot, _ in slot_lengths) == list(range(len(slot_lengths)))
        and len(slot_lengths) > 5000
    )

    scheduled = Counter()
    for (slot, source), length in sorted(slot_lengths.items()):
        scheduled[source] += length
        assert length == block_size or slot == len(slot_lengths) - 1
        assert all(
            abs(scheduled[s] - scheduled.total() * n / 7) < block_size
            for s, n in shares.items()
        )


def test_low_weight_sources_share_lane_and_mix_continues_after_tiny_source_is_exhausted(
    spark,
):
    doc_counts = {"big": 300, "tiny": 1, "unwanted": 5, "unknown": 5}
    doc_counts |= {f"site{n}": 1 for n in range(200)}
    weights = dict.fromkeys(doc_counts, 0.25)
    weights |= {"big": 49.0, "tiny": 1.0, "unwanted": 0.0, "absent": 9.0}
    del weights["unknown"]
    weights_df = create_small_dataframe(spark, weights.items(), WEIGHT_SCHEMA)
    mixed_df = take_mix(
        make_single_block_documents(spark, doc_counts),
        weights_df,
        MixSettings(4, 100, slack=0.02),
    )
    sources = [source[:4] for (source,) in collect_rows(mixed_df.select("source"))]
    assert Counter(sources) == {"site": 200, "big": 196, "tiny": 1}
    assert Counter(sources[:20]) == {"site": 10, "big": 10}


def test_many_skewed_sources_each_match_target_weight(spark):
    doc_counts = {
        f"site{n}": 200 if n % 40 == 0 else 2 + n % 23 for n in range(1500)
    } | {None: 3000}
    total_weight = sum(count**0.7 for count in doc_counts.values())
    weights = {
        source: count**0.7 / total_weight for source, count in doc_counts.items()
    }
    docs = make_single_block_documents(spark, doc_counts)
    mixed_df = mix_sources(docs, tempered_weights(docs), MixSettings(4, slack=0))
    columns = (
        "slot",
        "source",
        "block",
        "release",
        "deadline",
        "target_weight",
        "in_mix",
    )
    rows = sorted(collect_rows(mixed_df.select(*columns)), key=lambda row: row[0])
    assert len({slot for slot, *_ in rows}) == sum(doc_counts.values())

    scheduled, selected = Counter(), Counter()
    for slot, source, block, release, deadline, target_weight, in_mix in rows:
        weight = weights[source]
        assert block == scheduled[source] and abs(target_weight - weight) < 1e-10
        assert abs(release - block / weight) < 1.01
        assert abs(deadline - (block + 1) / weight) < 1.01
        # A source lags its target most just before one of its slots, and leads most just after.
        assert weight * slot - block < 1.5 and block + 1 - weight * (slot + 1) < 1.5
        scheduled[source] += 1
        selected[source] += in_mix
    assert selected.total() == pytest.approx(2 / min(weights.values()), rel=0.01)
    assert all(
        abs(selected[s] - weight * selected.total()) < 1.5
        for s, weight in weights.items()
    )


def test_edge_case_row_positions_are_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [
        (i, generate_text(i, 20), ("web", "books", None)[i % 3]) for i in range(60)
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "slot", "lane", "key", "weight"
    )
    columns = ("doc_id", "source", "position", "in_mix", "lane")
    baseline = collect_rows(
        mix_sources(docs, tempered_weights(docs), MixSettings(100)).select(*columns)
    )
    assert len({position for _, _, position, _, _ in baseline} - {None}) == len(rows)
    assert {source for _, source, _, in_mix, _ in baseline if in_mix} == {
        "web",
        "books",
        None,
    }
    repartitioned_df = mix_sources(
        docs.repartition(3), tempered_weights(docs), MixSettings(100)
    )
    assert_rows(repartitioned_df.select(*columns), baseline)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert take_mix(docs, tempered_weights(docs)).count() == 0
    assert mix_pieces(docs, tempered_weights(docs)).count() == 0


def test_sample_corpus_matches_target_weights(spark, larger_social_dir):
    doc_lengths = {
        i: len(text)
        for i, text in read_table_rows(
            larger_social_dir, "documents", ["doc_id", "text"]
        )
    }
    schedule_df = queries.source_schedule(spark, larger_social_dir)
    assert "Python" not in get_executed_plan(schedule_df)
    rows = collect_rows(
        schedule_df.select("doc_id", "source", "target_weight", "in_mix", "length")
    )
    chars_by_doc = Counter()
    selected_chars = Counter()
    for doc_id, source, _, in_mix, length in rows:
        chars_by_doc[doc_id] += length
        selected_chars[source] += length * in_mix
    assert chars_by_doc == {
        doc_id: max(size, 1) for doc_id, size in doc_lengths.items()
    }
    target_chars = {
        source: weight * selected_chars.total() for _, source, weight, *_ in rows
    }
    assert selected_chars == pytest.approx(target_chars, abs=MixSettings().block_size)
