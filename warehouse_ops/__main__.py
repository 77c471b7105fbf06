"""Run one job from the command line and write its result.

    spark-submit --py-files warehouse_ops.zip warehouse_ops/__main__.py <job> <tables_folder> <output_path>
    python -m warehouse_ops object_inventory /data/catalog_extract /data/inventory

``<job>`` is any ``run_<job>`` function of ``warehouse_ops.queries``; ``<tables_folder>``
holds the input tables as ``<table>.parquet`` datasets. The result replaces
``<output_path>``.
"""

from __future__ import annotations

import argparse

from warehouse_ops import queries
from warehouse_ops.session import build_session
from warehouse_ops.sinks.writers import replace_path


def jobs() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(queries) if name.startswith("run_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="warehouse_ops", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=jobs())
    parser.add_argument("tables_folder")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"warehouse_ops {args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = getattr(queries, f"run_{args.job}")(spark, args.tables_folder)
    rows = replace_path(result, args.output_path, args.format, sources=[args.tables_folder])
    print(f"{args.job}: {rows} rows written to {args.output_path}")


if __name__ == "__main__":
    main()
