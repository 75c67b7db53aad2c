"""Every constant of the scoring rules, the model and the queries, in one place."""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


def _frozen(d: dict) -> Mapping:
    return MappingProxyType(dict(d))


@dataclass(frozen=True)
class RiskConfig:
    # Points per event attribute; any other value, spelling or null adds 0.
    sensitivity_points: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Highly Confidential": 30, "Confidential": 20, "Internal": 10, "Public": 2,
    }))
    action_points: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "DELETE": 25, "SHARE": 20, "COPY": 18, "DOWNLOAD": 15, "PRINT": 12, "EDIT": 8, "VIEW": 3,
    }))
    location_points: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Foreign_IP": 35, "Proxy": 28, "Unknown": 22, "Home": 8, "VPN": 5, "Office": 0,
    }))
    # Flag points: after hours, weekend, failed access.
    after_hours_points: int = 20
    weekend_points: int = 15
    failed_points: int = 10
    # Transfer size tiers in MB, tried from the largest; the first strict match wins.
    size_tiers: tuple[tuple[float, int], ...] = ((100.0, 25), (50.0, 15), (10.0, 8))
    score_cap: int = 100

    high_risk_event_score: int = 60
    suspicious_record_score: int = 70

    # Business hours are [business_start, business_end); Saturday and Sunday are the weekend.
    business_start_hour: int = 9
    business_end_hour: int = 18

    # Declared domains of the inputs.
    departments: tuple[str, ...] = ("Finance", "Engineering", "HR", "Sales", "Legal", "Operations", "IT")
    statuses: tuple[str, ...] = ("Active", "On_Leave", "Terminating")
    sensitivity_levels: tuple[str, ...] = ("Highly Confidential", "Confidential", "Internal", "Public")
    actions: tuple[str, ...] = ("VIEW", "DOWNLOAD", "EDIT", "DELETE", "SHARE", "PRINT", "COPY")
    locations: tuple[str, ...] = ("Office", "Home", "VPN", "Unknown", "Foreign_IP", "Proxy")
    devices: tuple[str, ...] = ("Laptop", "Desktop", "Mobile", "Unknown")

    transfer_actions: tuple[str, ...] = ("DOWNLOAD", "COPY", "SHARE")
    # Two location sets: the wider one counts Unknown, the narrower does not.
    suspicious_locations: tuple[str, ...] = ("Foreign_IP", "Proxy", "Unknown")
    hostile_locations: tuple[str, ...] = ("Foreign_IP", "Proxy")

    # Isolation forest features, in model order.
    forest_features: tuple[str, ...] = (
        "total_events", "after_hours_pct", "failed_pct", "total_download_mb",
        "max_single_download_mb", "highly_conf_accesses", "foreign_ip_events",
        "proxy_events", "delete_events", "share_events", "high_sens_pct",
        "avg_rule_score", "max_rule_score",
    )
    forest_trees: int = 200
    forest_max_samples: int = 256
    forest_seed: int = 42
    contamination: float = 0.08
    # Rank error allowed by the approximate percentile, as a fraction of n.
    approx_percentile_accuracy: int = 10_000

    # Blend of the rule and anomaly signals, and the level bands (lower bounds).
    rule_weight: float = 0.60
    anomaly_weight: float = 0.40
    level_bands: tuple[tuple[float, str], ...] = ((70.0, "Critical"), (50.0, "High"), (30.0, "Medium"))
    lowest_level: str = "Low"

    # Largest row count of an account-level table that is broadcast to every
    # executor; beyond it joins shuffle on employee_id and adaptive execution
    # splits skewed partitions.
    max_broadcast_rows: int = 2_000_000
    # Largest number of values an exact quantile search brings to the driver
    # in its final step.
    quantile_final_values: int = 50_000


DEFAULT_CONFIG = RiskConfig()
