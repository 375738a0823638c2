"""Streaming jobs end with the batch result whatever the batching and restarts."""

import os

import pyarrow.parquet as pq

from compare import rows_of_spark
from emberline.operators import incidents as I
from emberline.plans import streams
from emberline.sources.liens import lien_records
from emberline.sources.tables import read_table
from emberline.streaming import jobs as S


def split_file(src, folder, parts):
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    # Reverse order so later dates arrive first and old rows arrive late.
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)][::-1]
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), c) for i, c in enumerate(chunks)]


def test_dedup_and_rollup_survive_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    files = split_file(os.path.join(root, "incidents.parquet"), str(tmp_path / "src"), 4)
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    out, cp = str(tmp_path / "dedup"), str(tmp_path / "dedup_cp")
    rout, rcp = str(tmp_path / "roll"), str(tmp_path / "roll_cp")
    S.dedup_calls(spark, str(tmp_path / "src"), out, cp, files_per_trigger=1)
    S.daily_rollup(spark, str(tmp_path / "src"), rout, rcp, files_per_trigger=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    pq.write_table(files[0][1], str(tmp_path / "src" / "again.parquet"))  # the same rows delivered twice
    got = S.dedup_calls(spark, str(tmp_path / "src"), out, cp, files_per_trigger=1)
    roll = S.daily_rollup(spark, str(tmp_path / "src"), rout, rcp, files_per_trigger=1)
    batch = I.finish_calls(I.scoped_calls(I.normalized_recent(read_table(spark, root, "incidents")), "residential"))
    assert rows_of_spark(got) == rows_of_spark(batch.select(*got.columns))
    assert roll.count() == batch.filter("house_number IS NOT NULL AND street IS NOT NULL") \
        .select("house_number", "street", "call_date").distinct().count()
    assert roll.filter("n_calls < nonfire_calls OR n_calls < 1").count() == 0


def test_lien_pages_land_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "lien_pages.parquet"))
    src = tmp_path / "pages"
    src.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(src / "a.parquet"))
    out, cp = str(tmp_path / "liens"), str(tmp_path / "liens_cp")
    S.land_liens(spark, str(src), out, cp, files_per_trigger=1)
    pq.write_table(table.slice(half), str(src / "b.parquet"))
    pq.write_table(table.slice(0, 1), str(src / "c.parquet"))  # a page delivered again
    got = S.land_liens(spark, str(src), out, cp, files_per_trigger=1)
    want = lien_records(read_table(spark, root, "lien_pages"), keep_page_id=True)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_streams_start_over_when_an_input_file_is_replaced(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "odd")
    names = ("incidents", "lien_pages", "assessments", "parcels")
    tables = {name: pq.read_table(os.path.join(odd, f"{name}.parquet")) for name in names}
    jobs = [streams.stream_incident_dedup, streams.stream_incident_daily_rollup, streams.stream_area_year_labels,
            streams.stream_lien_landing]

    def results(root, shares):
        for name, share in shares.items():
            os.makedirs(root, exist_ok=True)
            pq.write_table(tables[name].slice(0, int(tables[name].num_rows * share)), os.path.join(root, f"{name}.parquet"))
        return [rows_of_spark(job(spark, root)) for job in jobs]

    changed = str(tmp_path / "changed")
    first = results(changed, dict.fromkeys(names, 1) | {"incidents": 0.2, "lien_pages": 0.2})
    assert results(changed, {}) == first
    assert results(changed, {"incidents": 1, "lien_pages": 1}) == results(str(tmp_path / "fresh"), dict.fromkeys(names, 1)) != first
