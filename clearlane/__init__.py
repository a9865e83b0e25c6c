"""Road congestion analytics on Spark: ingest reports, learn congestion levels, reroute traffic."""

from clearlane.model import Cluster, Model, Scaler
from clearlane.rules import ScoringRules

__all__ = ["Cluster", "Model", "Scaler", "ScoringRules"]
