"""Run the layers as jobs that can be submitted one by one.

    python -m tripflow.jobs bronze   --lake LAKE --raw RAW_FOLDER [--allow-layout-change]
    python -m tripflow.jobs silver   --lake LAKE
    python -m tripflow.jobs gold     --lake LAKE
    python -m tripflow.jobs register --lake LAKE --database NAME

``RAW_FOLDER`` holds a folder of monthly Parquet files for each service. Every layer is stored in
``--format``, Parquet by default; all jobs of one lake take the same. Files with wider whole numbers or
new columns are loaded only with ``--allow-layout-change``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tripflow.feeds import SERVICES
from tripflow.plans.catalog import GOLD_DATABASE
from tripflow.plans.refresh import STAGES, run_stage
from tripflow.schemas import RAW_SCHEMAS
from tripflow.session import Lake, build_session
from tripflow.sources.layouts import folder_layout
from tripflow.sources.raw import read_raw_folder

JOBS = ("bronze", "silver", "gold", "register")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow.jobs")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--lake", required=True)
    parser.add_argument("--raw")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--database", default=GOLD_DATABASE)
    parser.add_argument("--allow-layout-change", action="store_true")
    options = parser.parse_args(arguments)
    if options.job == "bronze" and not options.raw:
        parser.error("bronze needs --raw")
    spark = build_session(f"tripflow-{options.job}")
    raw = {}
    for service in SERVICES if options.job == "bronze" else ():
        folder, layout = f"{options.raw.rstrip('/')}/{service}", RAW_SCHEMAS[service]
        if options.allow_layout_change:
            layout = folder_layout(spark, folder, layout)
        raw[service] = read_raw_folder(spark, folder, layout)
    for stage in STAGES:
        if stage.partition(":")[0] == options.job:
            run_stage(spark, stage, Lake(options.lake.rstrip("/"), options.format), raw, options.database,
                      options.allow_layout_change)


if __name__ == "__main__":
    main()
