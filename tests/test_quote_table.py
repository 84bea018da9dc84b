"""The table of current quotes, on made-up quote lines in a few arrival files."""

import glob
import os

from streamlens.sources import streams as src
from streamlens.streaming import quote_table as qt
from streamlens.streaming.runner import await_completion
from tests.replay import AVAILABLE_NOW, arrivals


def line(ticker, date, close):
    return f"{ticker},{date},1,2,1,{close},1,10"


def closes(spark, root):
    return sorted((x.ticker, str(x.date), x.close, x.batch_no) for x in qt.current_quotes(spark, root).collect())


def test_later_deliveries_replace_quotes_across_restarts(spark, scratch):
    root, ck, landing = (os.path.join(scratch, name) for name in ("table", "ck", "in"))
    files = [[line("A", "2026.1.5", 1), line("A", "2026.2.2", 2)], ["Ticker,Date", "broken"],
             [line("A", "2026.1.05", 3), line("A", "2026.1.5", 4), line("B", "2026.1.5", 5), line("B", "2026.1.5", 5)], [line("B", "2026.1.6", 6)]]
    arrivals(spark, [(v, k) for k, values in enumerate(files[:3]) for v in values], "value string, batch_no int", landing, "text")
    run = lambda: await_completion(qt.quote_table_stream(src.text_dir_stream(spark, landing, max_files_per_trigger=1), root, ck, AVAILABLE_NOW), 300)
    assert closes(spark, root) == []
    run()
    # Of two lines in one file the greater text holds: "2026.1.5" is after "2026.1.05".
    want = [("A", "2026-01-05", 4.0, 2), ("A", "2026-02-02", 2.0, 0), ("B", "2026-01-05", 5.0, 2)]
    assert closes(spark, root) == want
    spark.createDataFrame([(files[3][0],)], "value string").coalesce(1).write.text(os.path.join(landing, "batch_no=3"))
    run()
    assert closes(spark, root) == sorted([*want, ("B", "2026-01-06", 6.0, 3)])


def test_a_retried_batch_changes_nothing_and_old_versions_go(spark, scratch):
    root = os.path.join(scratch, "table")
    write = qt.QuoteTable(root)
    batch = lambda k: spark.createDataFrame([(line("A", f"2026.1.{k + 1}", k), k)], "value string, batch_no int")
    for k in range(4):
        write(batch(k), k)
    before = closes(spark, root)
    assert len(before) == 4 and len(glob.glob(f"{root}/month=*/batch_id=*")) == 2
    qt.QuoteTable(root)(batch(3), 3)
    assert closes(spark, root) == before
