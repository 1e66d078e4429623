"""Removal of passages where several rows share an id."""

from spinmatch.llm import phrasededup


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [
        (1, passage), (2, f"{'x ' * 100}{passage} a"), (2, f"b {passage}"), (2, f"b {passage}"), (2, "short"), (2, None),
        (3, passage), (3, f"c {' '.join(f'v{i}' for i in range(20))}"), (3, f"{' '.join(f'v{i}' for i in range(20))} d"),
    ]
    got = phrasededup.without_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), window_words=12
    ).collect()
    kept = [(1, passage), (2, "x " * 100 + "a"), (2, "b"), (2, "b"), (2, "short"), (2, ""), (3, ""), rows[-2], rows[-1]]
    assert sorted((r.doc_id, r.kept_text) for r in got) == sorted(kept)
