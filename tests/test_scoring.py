"""Error rates against a textbook edit distance, and the worked cases."""

from __future__ import annotations

import random

import pytest


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def norm(s):
    return " ".join((s or "").split())


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_table_scores_match_brute_force(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    from voxframe.plans import jobs
    import pyarrow.parquet as pq
    utts = {r["utt_id"]: r["sentence"] for r in pq.read_table(f"{sf001}/utterances.parquet").to_pylist()}
    rows = {(r["utt_id"], r["run"], r["hyp"]) for r in pq.read_table(f"{sf001}/transcripts.parquet").to_pylist()}
    keys = {}
    for u, run, hyp in rows:
        keys.setdefault((u, run), []).append(hyp)
    expected = {}
    for (u, run), hyps in keys.items():
        if len(hyps) > 1 or u not in utts:
            continue
        ref, hyp = norm(utts[u]), norm(hyps[0])
        e = expected.setdefault(run, [0, 0, 0, 0, 0])
        e[0] += 1
        e[1] += edit_distance(ref.split(), hyp.split())
        e[2] += len(ref.split())
        e[3] += edit_distance(ref, hyp)
        e[4] += len(ref)
    wer = {r.run: (r.pairs, r.word_edits, r.ref_words) for r in jobs.wer_by_run(spark, sf001).collect()}
    cer = {r.run: (r.char_edits, r.ref_chars) for r in jobs.cer_by_run(spark, sf001).collect()}
    assert set(wer) == set(expected)
    for run, e in expected.items():
        assert wer[run] == tuple(e[:3]) and cer[run] == tuple(e[3:])


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_evaluate_predictions_matches_brute_force(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    """Greedy CTC decoding and scoring of the stored logits in plain Python."""
    import pyarrow.parquet as pq

    from voxframe.plans import jobs

    vocab = {r["id"]: r["token"] for r in pq.read_table(f"{sf001}/vocab.parquet").to_pylist()}
    blank = max(vocab)

    def text(ids):
        out = []
        for i in ids:
            tok = vocab.get(i, "[UNK]")
            out.append(" " if tok == "|" else tok)
        return "".join(out).strip(" ")

    totals = [0, 0, 0, 0, 0]
    for r in pq.read_table(f"{sf001}/predictions.parquet").to_pylist():
        best = [max(range(len(f)), key=lambda k, f=f: (f[k], -k)) for f in r["logits"]]
        collapsed = [x for n, x in enumerate(best) if n == 0 or x != best[n - 1]]
        hyp = norm(text([x for x in collapsed if x != blank]))
        ref = norm(text([x for x in r["labels"] if x not in (-100, blank)]))
        totals[0] += 1
        totals[1] += edit_distance(ref.split(), hyp.split())
        totals[2] += len(ref.split())
        totals[3] += edit_distance(ref, hyp)
        totals[4] += len(ref)
    got = jobs.evaluate_predictions(spark, sf001).first()
    assert [got.rows, got.word_edits, got.ref_words, got.char_edits, got.ref_chars] == totals
