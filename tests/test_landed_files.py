from __future__ import annotations

from closepass.schemas import FEED_PAGES
from closepass.sources.landed_files import missing_files, read_feed_files, read_risk_files


def test_a_file_is_read_character_for_character(spark, tmp_path):
    # Made-up bodies, most of them no JSON on purpose.
    bodies = {1: ' {"a": "é\\n"}\r\n\n', 2: "", 3: "\ttext, \"quoted\" \U0001f680 ", -4: "{}"}
    for number, (key, body) in enumerate(bodies.items()):
        folder = tmp_path / "files" / str(number % 2)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{key}.json").write_bytes(body.encode())
    sizes = {key: len(body.encode()) for key, body in bodies.items()}
    log = spark.createDataFrame([(key, 200, n) for key, n in (sizes | {9: 5}).items()], "page_id long, http_status int, n_bytes int")
    pages = read_feed_files(log, str(tmp_path / "files"))
    assert pages.columns == FEED_PAGES.names
    assert {r["page_id"]: r["body"] for r in pages.collect()} == bodies
    # A lost file is no empty response.
    assert [r["page_id"] for r in missing_files(log, "page_id", str(tmp_path / "files")).collect()] == [9]
    risk = read_risk_files(log.withColumnRenamed("page_id", "response_id"), str(tmp_path / "files"))
    assert {r["response_id"]: r["body"] for r in risk.collect()} == bodies
