"""Saved rows: only new and changed ones are computed, and readers see one row for each key."""

from pyspark.sql import functions as F

from quillmark.sources.saved import SavedTable


def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "id string, text string")


def test_only_changes_are_computed(spark, tmp_path):
    computed = []

    def lengths(stale, keep):
        computed.append({r.id for r in stale.select("id").collect()})
        return stale.select(*keep, F.length("text").alias("n"), F.lit(len(computed)).alias("run"))

    saved = SavedTable(spark, str(tmp_path / "lengths"), "id", merge_after=2)
    assert saved.read() is None

    def refresh(texts):
        rows = saved.refresh(table(spark, texts), "text", lengths).collect()
        assert {r.id: r.n for r in rows} == {k: len(v or "") for k, v in texts.items()} and len(rows) == len(texts)
        return {r.id for r in rows if r.reused}

    assert refresh({"a": "one", "b": None, "c": "three"}) == set()
    assert refresh({"a": "one", "b": "", "c": "3", "d": "four"}) == {"a", "b"}
    assert refresh({"a": "one", "b": "", "c": "3"}) == {"a", "b", "c"}
    assert refresh({"a": "1", "b": "", "c": "3", "d": "four"}) == {"b", "c", "d"}
    assert refresh({"a": "one", "b": "", "c": "3", "d": "four"}) == {"b", "c", "d"}
    assert computed == [{"a", "b", "c"}, {"c", "d"}, set(), {"a"}, {"a"}]
    assert any(p.name.endswith("-whole") for p in (tmp_path / "lengths").iterdir())


def test_a_stopped_refresh_leaves_the_table(spark, tmp_path):
    saved = SavedTable(spark, str(tmp_path / "rows"), "id")
    keep = lambda stale, keep: stale.select(*keep, "text")
    saved.refresh(table(spark, {"a": "x"}), "text", keep)
    stopped = tmp_path / "rows" / "000002-changes"
    table(spark, {"a": "half"}).write.parquet(str(stopped))
    (stopped / "_SUCCESS").unlink()
    assert [r.text for r in saved.read().collect()] == ["x"]
    assert {r.id: r.text for r in saved.refresh(table(spark, {"a": "y", "b": "z"}), "text", keep).collect()} == {"a": "y", "b": "z"}
