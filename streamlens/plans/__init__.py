"""Inspection of physical plans."""

from streamlens.plans.inspect import count_nodes, physical_plan, uses

__all__ = ["count_nodes", "physical_plan", "uses"]
