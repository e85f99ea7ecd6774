"""Command line: ``python -m timeledger <command> ...``.

  ingest LANDING WAREHOUSE          ingest every unfinished batch (resumable)
  stream-ingest LANDING ROOT        land feeds as streams and ingest as manifests arrive
  reports WAREHOUSE LANDING OUT     write one XML monthly work report per period to the new folder OUT
"""

from __future__ import annotations

import sys

from timeledger.plans import reports as R
from timeledger.plans.runner import run_ingest, warehouse_tables
from timeledger.session import submitted_session
from timeledger.sources.landing import Landing, read_lookup


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in {"ingest", "stream-ingest", "reports"}:
        print(__doc__)
        return 2
    spark = submitted_session()
    cmd = argv[0]
    if cmd == "ingest" and len(argv) == 3:
        run_ingest(spark, Landing.from_folder(spark, argv[1]), argv[2]).groupBy("feed", "outcome").count().show()
    elif cmd == "stream-ingest" and len(argv) == 3:
        from timeledger.streaming.ingest import stream_ingest

        stream_ingest(spark, argv[1], argv[2]).groupBy("feed", "outcome").count().show()
    elif cmd == "reports" and len(argv) == 4:
        t = warehouse_tables(spark, argv[1])
        periods = R.report_periods(read_lookup(spark, argv[2], "feed_batches"))
        R.write_month_documents(R.month_documents(t["month_work"], t["employees"], t["projects"], periods), argv[3])
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
