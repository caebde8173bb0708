"""Command line: run the ingest, a report, a backfill or a scrub.

    python -m honeylake ingest  --tables DIR --out DIR [--run-id ID]
    python -m honeylake refresh --tables DIR --out DIR [--run-id ID]
    python -m honeylake compact --tables DIR --out DIR [--rows-per-file N]
    python -m honeylake ingest-files --http DIR --firewall DIR --incidents DIR --countries FILE
                                     --feed NAME=FILE ... [--exclude LIST] --out DIR
    python -m honeylake report  NAME (--tables DIR | --published DIR) [--out DIR]
                                [--token TOKEN] [--bait-path PATH] [--min-entropy BITS]
    python -m honeylake backfill --tables DIR --archive DIR --run-dir DIR [--now ISO]
    python -m honeylake scrub   --tables DIR --archive DIR --run-dir DIR [--log http]

``refresh`` adds the records in ``--tables``, those that arrived since the last run, to
what an ingest published. Reports print their rows, or write them as Parquet with ``--out``. ``--published``
reads what an ingest wrote to that folder instead of curating the raw tables again.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from honeylake.operators.exclusion import excluded_addresses
from honeylake.plans import (activity, approx, attack_patterns, classifier, clients, compaction, curate, ingest,
                             investigation, maintenance, members, refresh, suspicion, threat_reports, traffic,
                             traffic_rules)
from honeylake.schemas import FIREWALL_SCHEMA, HTTP_SCHEMA
from honeylake.session import build_session
from honeylake.sources.files import RawInputs
from honeylake.sources.tables import LogTables

REPORTS = {
    **{name: (lambda n: lambda s, r: traffic.run_count_report(s, r, n))(name)
       for name in traffic.COUNT_REPORTS},
    "http_unique_ips_per_day": traffic.http_unique_ips_per_day,
    "http_unique_ips_per_hour": traffic.http_unique_ips_per_hour,
    "waf_unique_ips_per_day": traffic.waf_unique_ips_per_day,
    "waf_unique_ips_per_hour": traffic.waf_unique_ips_per_hour,
    "threat_incidents_summary": threat_reports.threat_incidents_summary,
    "threat_incident_details": threat_reports.threat_incident_details,
    "threat_consensus_indicators": threat_reports.threat_consensus_indicators,
    "threat_suspicious_requests": threat_reports.threat_suspicious_requests,
    "threat_unknown_ua": threat_reports.threat_unknown_ua,
    "members_attackers": members.members_attackers,
    "members_incidents_summary": members.members_incidents_summary,
    "members_attack_chain": members.members_attack_chain,
    "members_attack_chains": members.members_attack_chains,
    "members_high_entropy": members.members_high_entropy,
    "path_entropy": members.path_entropy,
    "threat_scores": curate.address_threat_scores,
    "ip_profile": investigation.ip_profile,
    "zone_daily_summary": investigation.zone_daily_summary,
    "tor_share_by_zone_hour": investigation.tor_share_by_zone_hour,
    "feed_coverage": investigation.feed_coverage,
    "feed_overlap": investigation.feed_overlap,
    "incident_prior_requests": investigation.incident_prior_requests,
    "shared_path_clusters": investigation.shared_path_clusters,
    "classify_user_agents": investigation.classify_user_agents,
    "approx_top_paths": approx.approx_top_paths,
    "flagged_ip_classifier": classifier.flagged_ip_classifier,
    "client_sessions": activity.client_sessions,
    "path_probe_sequences": activity.path_probe_sequences,
    "firewall_spikes": activity.firewall_spikes,
    "firewall_blocklist": activity.firewall_blocklist,
    "ingest_reconciliation": activity.ingest_reconciliation,
    "attack_path_patterns": attack_patterns.attack_path_patterns,
    "attacker_lookalikes": attack_patterns.attacker_lookalikes,
    "suspicion_scores": suspicion.suspicion_scores,
    "heavy_networks": clients.heavy_networks,
    "rolling_unique_clients": clients.rolling_unique_clients,
    "regular_callers": clients.regular_callers,
    "flagged_traffic_rules": traffic_rules.flagged_traffic_rules,
    "path_randomness": traffic_rules.path_randomness,
    "backfill_report": maintenance.backfill_report,
    "scrub_report": maintenance.scrub_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="honeylake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--run-id")
    p = sub.add_parser("compact")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS))
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--published")
    p.add_argument("--out")
    p.add_argument("--token")
    p.add_argument("--bait-path")
    p.add_argument("--min-entropy", type=float)
    p = sub.add_parser("ingest-files")
    for name in ("http", "firewall", "incidents", "countries", "out"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--feed", action="append", required=True, metavar="NAME=FILE")
    p.add_argument("--exclude", default="", help="comma-separated addresses")
    p.add_argument("--framing", choices=["array", "lines"], default="array")
    p.add_argument("--incident-framing", choices=["array", "lines"], default="array")
    p.add_argument("--pattern", default="*.json", help="names of the log files")
    p.add_argument("--run-id")
    for name in ("backfill", "scrub"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--archive", required=True)
        p.add_argument("--run-dir", required=True)
        if name == "backfill":
            p.add_argument("--now", help="ISO time, default the current time")
            p.add_argument("--cap", type=int, help="keep only so many events per site and hour")
        else:
            p.add_argument("--log", choices=["firewall", "http"], default="firewall")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "ingest":
        ingest.run_ingest(spark, args.tables, args.out, args.run_id).show()
    elif args.command == "refresh":
        refresh.refresh(curate.Deployment(spark, args.tables), args.out, args.run_id).show(1000)
    elif args.command == "compact":
        compaction.compact_log_archive(spark, args.tables, args.out, args.rows_per_file).show(1000)
    elif args.command == "report":
        source = ingest.CuratedRun(spark, args.published) if args.published else args.tables
        given = {k: getattr(args, k) for k in ("token", "bait_path", "min_entropy")
                 if getattr(args, k) is not None}
        df = REPORTS[args.name](spark, source, **given)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "ingest-files":
        inputs = RawInputs(spark, args.firewall, args.http, args.incidents, args.countries,
                           dict(f.split("=", 1) for f in args.feed), args.exclude, args.framing,
                           args.incident_framing, args.pattern)
        ingest.ingest_files(inputs, args.out, args.run_id).show()
    elif args.command == "backfill":
        now = (datetime.fromisoformat(args.now) if args.now else datetime.now(timezone.utc))
        if now.tzinfo is None:
            now = now.replace(tzinfo=timezone.utc)
        fresh = maintenance.prepare_backfill(spark, args.tables, now, cap=args.cap)
        maintenance.apply_backfill_to_archive(spark, args.archive, fresh, now, args.run_dir)
    elif args.command == "scrub":
        t = LogTables(spark, args.tables)
        schema = FIREWALL_SCHEMA if args.log == "firewall" else HTTP_SCHEMA
        maintenance.scrub_archive_files(spark, args.archive, schema,
                                        excluded_addresses(t.exclusions), args.run_dir)


if __name__ == "__main__":
    main()
