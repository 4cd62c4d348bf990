"""Tests for the CLI, from CSV ingestion to the gold table. Subscribers are synthetic."""

import re
from datetime import UTC, datetime

from offerlake.cli import build_parser, main, discover_table_jobs
from offerlake.sources.lake import table_path
from tests.support import at, settings, to_sorted_tuples, write_tables


def test_every_job_has_a_unique_name_and_a_description():
    jobs = discover_table_jobs()
    assert len({job.__name__ for job in jobs}) == len(jobs)
    assert all(job.__doc__ for job in jobs)
    assert "assign-vouchers" in build_parser().format_help()


def test_options_are_parsed_as_their_declared_types():
    command = "gold-as-of --data-dir tables --run-no 1 --cutoffs 2024-01-05 2024-01-06T07:00+07:00"
    options = build_parser().parse_args(command.split())
    assert (options.run_no, options.cutoffs, options.output_dir) == (
        1,
        [at(5), at(6)],
        None,
    )


def test_boolean_flags_default_to_false():
    command = (
        "run-daily-gold --log log --output-dir lake --run-date 2024-01-31 --by-pair"
    )
    options = build_parser().parse_args(command.split())
    assert (options.by_pair, options.incrementally) == (True, False)


def test_csv_to_gold_table_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([command, *flags])

    crm, catalog, events = (
        tmp_path / f"{name}.csv" for name in ("crm", "catalog", "probe")
    )
    crm.write_text("msisdn,age,gender,address\n007,30,Male,\n")
    catalog.write_text("domain,category\na.example,Music\n")
    visit = "007,0,0,a.example,Music\n"
    events.write_text(
        f"msisdn,latitude,longitude,domain,new_category\n{visit}{visit}7{visit}"
    )
    lake, topic, service, gold = (
        tmp_path / name for name in ("lake", "topic", "service", "gold")
    )

    run_cli("load-dimension-files", crm_csv=crm, catalog_csv=catalog, data_dir=lake)
    campaign = {
        "store_id": 70,
        "target_category": "Music",
        "min_age": 18,
        "max_age": 60,
    }
    delivery = write_tables(tmp_path / "delivery", ads_config=[campaign])
    run_cli("load-campaign-delivery", delivery=delivery, data_dir=lake)
    for _ in range(2):
        run_cli("publish-event-files", event_csv=events, topic=topic, output_dir=lake)
        run_cli("serve-vouchers", topic=topic, data_dir=lake, output_dir=service)
        run_cli(
            "follow-vouchers",
            view="ranking",
            data_dir=service,
            output_dir=tmp_path / "live",
        )
    assert re.findall(r"a\.example *\|(\d+)", capsys.readouterr().out) == ["2", "4"]

    log = table_path(str(service), "log_voucher")
    today = datetime.now(UTC).date()
    run_cli("run-daily-gold", log=log, output_dir=gold, run_date=today)
    assert "a.example" in capsys.readouterr().out

    run_cli("preview-gold", output_dir=gold, save=tmp_path / "preview")
    preview_df = spark.read.parquet(str(tmp_path / "preview"))
    assert to_sorted_tuples(preview_df) == [(1, "Music", "a.example", 4, 1)]
