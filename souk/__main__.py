"""Run one souk job from the command line.

    python -m souk process_purchases /data/marketplace --out /data/out/purchases

The job reads the marketplace tables of the folder (``<name>.parquet``) and
its result is written as Parquet to ``--out``, or its first rows are shown.
"""

from __future__ import annotations

import argparse

from souk.jobs import accounts, catalog, purchases, reports, streams
from souk.session import build_session

JOBS = {
    "process_purchases": purchases.process_purchases_job,
    "process_purchases_as_of": purchases.process_purchases_as_of_job,
    "purchase_status_counts": purchases.purchase_status_counts_job,
    "publish_purchase_events": purchases.publish_purchase_events_job,
    "first_match": purchases.first_match_job,
    "add_products": catalog.add_products_job,
    "add_products_as_of": catalog.add_products_as_of_job,
    "init_catalog": catalog.init_catalog_job,
    "list_products": catalog.list_products_job,
    "catalog_rebuild_with_listings": catalog.catalog_rebuild_with_listings_job,
    "register_users": accounts.register_users_job,
    "open_sessions": accounts.open_sessions_job,
    "close_sessions": accounts.close_sessions_job,
    "resolve_sessions": accounts.resolve_sessions_job,
    "resolve_roles": accounts.resolve_roles_job,
    "init_accounts": accounts.init_accounts_job,
    "account_lifecycle": accounts.account_lifecycle_job,
    "purchase_topic_consume": reports.purchase_topic_consume_job,
    "seller_sales_report": reports.seller_sales_report_job,
    "daily_activity_report": reports.daily_activity_report_job,
    "products_bought_together": reports.products_bought_together_job,
    "purchase_stream": streams.purchase_stream_job,
    "listing_stream": streams.listing_stream_job,
    "registration_stream": streams.registration_stream_job,
    "login_stream": streams.login_stream_job,
    "logout_stream": streams.logout_stream_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="souk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
