"""Power flow reports for transmission lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import ratio_sort_key, mean, safe_divide
from gridhouse.functions.times import minute_number, minute_number_to_timestamp
from gridhouse.galaxy.facts import TRANSMISSION
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.ordering import top_k, with_ranks
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import materialize
from gridhouse.sources.assets import LINE


def top_flow_lines(galaxy: GalaxyReader, places: int = 20) -> DataFrame:
    """Return the top `places` lines by peak flow, with the first minute each reached its peak."""
    minute_expr = minute_number("day", "sk_time_of_day")
    flows_df = aggregate(
        galaxy.fact(TRANSMISSION).filter("power_flow_mw IS NOT NULL"),
        ["asset_code AS line_code"],
        peak=f"max(struct(power_flow_mw AS flow, -{minute_expr} AS earliness))",
        mean_flow_mw=mean("power_flow_mw"),
        minutes="count(*)",
    )
    top_flows_df = materialize(
        top_k(flows_df, places, "peak.flow DESC, line_code"), "winners"
    )
    lines_df = galaxy.current_versions(
        LINE, [row.line_code for row in top_flows_df.collect()]
    )
    return top_flows_df.join(lines_df, "line_code").selectExpr(
        "position",
        "line_code",
        "origin_substation_name",
        "destination_substation_name",
        "peak.flow AS peak_flow_mw",
        f"{minute_number_to_timestamp('-peak.earliness')} AS peak_minute",
        "mean_flow_mw",
        "minutes",
    )


def transmission_bottlenecks(
    galaxy: GalaxyReader, threshold: float = 0.75
) -> DataFrame:
    """Rank lines by mean flow and loss ratio, and flag those at or above `threshold` in both.

    The source has no line ratings, so each line is compared with other lines rather than with its
    capacity. Ranks are percent ranks from 0 to 1.
    """
    totals_df = aggregate(
        galaxy.fact(TRANSMISSION).filter("power_flow_mw > 0 AND losses_mw >= 0"),
        ["asset_code AS line_code"],
        minutes="count(*)",
        flow="sum(power_flow_mw)",
        losses="sum(losses_mw)",
    )
    ranked_df = with_ranks(
        materialize(totals_df, "line-totals"),
        lighter=ratio_sort_key("flow * 100", "minutes"),
        thriftier=ratio_sort_key("losses * 100", "flow * 100"),
    )
    scored_df = ranked_df.selectExpr(
        "line_code",
        "minutes",
        f"{safe_divide('flow', 'minutes')} AS mean_flow_mw",
        f"{safe_divide('losses', 'flow')} AS loss_ratio",
        "lighter / greatest(ranked_rows - 1, 1) AS flow_rank",
        "thriftier / greatest(ranked_rows - 1, 1) AS loss_rank",
    )
    return scored_df.selectExpr(
        "*", f"least(flow_rank, loss_rank) >= double('{threshold}') AS is_bottleneck"
    )
