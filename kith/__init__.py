"""Community analytics for large weighted graphs, built on Spark DataFrames."""

from kith.operators.graph import Graph
from kith.plans.detection import DetectionSettings, Hierarchy, detect_communities
from kith.plans.stopping import StopRule
from kith.plans.text_job import detect_from_text
from kith.runtime.scratch import scratch_scope
from kith.runtime.session import start_session
from kith.sources.edge_lists import EdgeListFormat

__all__ = [
    "DetectionSettings",
    "EdgeListFormat",
    "Graph",
    "Hierarchy",
    "StopRule",
    "detect_communities",
    "detect_from_text",
    "scratch_scope",
    "start_session",
]
