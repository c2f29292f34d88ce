"""Record linkage between the people IDs and the value provider's foreign IDs.

Two cascades run side by side over the same players:

* the external numeric ID (mlbID): equal ID, then normalised full name, then the
  truncated ID key;
* the career value totals (WAR_bat, WAR_pit): equal ID, then normalised name, then the
  ID stripped of punctuation, then the truncated ID key.

Every tier is an equality on a derived key.  The plan never joins players to raw
candidate rows: each value table is first reduced to one row per foreign ID
(``foreign_ids``), then to one winning candidate per (tier, key)
(``tier_candidates``), so namesakes cannot multiply rows.  Players are expanded to one
row per tier key and joined to the candidates in a single equi-join on (tier, key),
then folded back to one row per player.  The tier a player resolves on is the first
whose values are present (``resolve_tiers``); later tiers never change an earlier
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import round_binary_half_even
from dugout.functions.text import norm_name, strip_id, trunc_id, trunc_stripped
from dugout.session import small_side

# Value totals are summed exactly as decimals, then reported as the nearest double.
WAR_DECIMAL = "decimal(30,12)"

ID_TIERS = ["exact", "name", "truncated"]
WAR_TIERS = ["exact", "name", "stripped", "truncated"]


def foreign_summary(war: DataFrame) -> DataFrame:
    """One row per player_ID of a value table.

    total: exact sum of WAR (nulls add 0, so all-null rows give 0.0); name: the first
    non-null name_common by line_no; first_*: name, mlb_ID and line_no of the first
    row; mlb, mlb_line: the first non-null mlb_ID and its line_no; rows: the row count.

    An ID's rows mostly share name and mlb_ID, so they are first summed by all three: these sums are
    hashed, while picking the first texts needs rows sorted by ID, so few rows are left to sort.
    """
    alike = war.groupBy("player_ID", "name_common", "mlb_ID").agg(
        F.sum(F.col("WAR").cast(WAR_DECIMAL)).alias("WAR"), F.min("line_no").alias("line_no"),
        F.count(F.lit(1)).alias("rows"))
    agg = alike.groupBy("player_ID").agg(
        F.coalesce(F.sum("WAR"), F.lit(0).cast(WAR_DECIMAL)).cast("double").alias("total"),
        F.min_by("name_common", F.when(F.col("name_common").isNotNull(), F.col("line_no"))).alias("name"),
        F.min_by(F.struct("name_common", "mlb_ID", "line_no"), "line_no").alias("_first"),
        F.min_by(F.struct("mlb_ID", "line_no"),
                 F.when(F.col("mlb_ID").isNotNull(), F.col("line_no"))).alias("_known"),
        F.sum("rows").alias("rows"),
    )
    return agg.select(
        "player_ID", "total", "name",
        F.col("_first.name_common").alias("first_name"),
        F.col("_first.mlb_ID").alias("first_mlb"),
        F.col("_first.line_no").alias("first_line"),
        F.col("_known.mlb_ID").alias("mlb"),
        F.col("_known.line_no").alias("mlb_line"),
        "rows",
    )


def war_foreign_totals(bat_summary: DataFrame, pit_summary: DataFrame) -> DataFrame:
    """(source, player_ID, total, name) for both value tables."""
    return bat_summary.select(F.lit("bat").alias("source"), "player_ID", "total", "name").unionByName(
        pit_summary.select(F.lit("pit").alias("source"), "player_ID", "total", "name"))


def foreign_ids(bat_summary: DataFrame, pit_summary: DataFrame) -> DataFrame:
    """One row per foreign ID over both value tables, batting side first.

    Both summaries are aggregated by player_ID, so this outer join is co-partitioned.
    name_cand is the candidate for the name tier of the ID cascade (the first row of
    the batting side, else of the pitching side); known_cand the candidate for the
    equal and truncated tiers (the first row with a known mlb_ID, batting first).
    """
    b = bat_summary.select("player_ID", *[F.col(c).alias("b_" + c) for c in bat_summary.columns[1:]])
    p = pit_summary.select("player_ID", *[F.col(c).alias("p_" + c) for c in pit_summary.columns[1:]])
    j = b.join(p, "player_ID", "full")
    has_bat = F.col("b_total").isNotNull()
    return j.select(
        "player_ID",
        F.col("b_total").alias("WAR_bat"),
        F.col("p_total").alias("WAR_pit"),
        F.col("b_name").alias("bat_name"),
        F.col("p_name").alias("pit_name"),
        F.when(has_bat, F.struct(F.lit(0).alias("src"), F.col("b_first_line").alias("line"),
                                 F.col("b_first_mlb").alias("mlb"), F.col("b_first_name").alias("name")))
        .otherwise(F.struct(F.lit(1).alias("src"), F.col("p_first_line").alias("line"),
                            F.col("p_first_mlb").alias("mlb"), F.col("p_first_name").alias("name")))
        .alias("name_cand"),
        F.when(F.col("b_mlb").isNotNull(),
               F.struct(F.lit(0).alias("src"), F.col("b_mlb_line").alias("line"), F.col("b_mlb").alias("mlb")))
        .when(F.col("p_mlb").isNotNull(),
              F.struct(F.lit(1).alias("src"), F.col("p_mlb_line").alias("line"), F.col("p_mlb").alias("mlb")))
        .alias("known_cand"),
    )


def _cand(kind: str, key: Column, id_src=None, id_line=None, id_mlb=None,
          bat_pid=None, bat=None, pit_pid=None, pit=None) -> Column:
    def typed(c, kind_name):
        return (F.lit(None) if c is None else c).cast(kind_name)

    return F.struct(
        F.lit(kind).alias("kind"), key.alias("key"),
        typed(id_src, "int").alias("id_src"), typed(id_line, "long").alias("id_line"),
        typed(id_mlb, "long").alias("id_mlb"),
        typed(bat_pid, "string").alias("bat_pid"), typed(bat, "double").alias("bat"),
        typed(pit_pid, "string").alias("pit_pid"), typed(pit, "double").alias("pit"),
    )


def tier_candidates(fids: DataFrame) -> DataFrame:
    """The winning candidate per (kind, key) for every tier of both cascades.

    kind is 'exact', 'name', 'stripped' or 'truncated'.  ID tiers take the first
    candidate in (source, line_no) order among those with a known mlb_ID; value tiers
    take, per side, the candidate with the smallest player_ID.  id_candidates counts
    the ID candidates sharing the key.  One aggregate, one shuffle, for all tiers.
    An ID's names are mostly equal; its candidates for one name are then one row.
    """
    pid = F.col("player_ID")
    bat_pid = F.when(F.col("WAR_bat").isNotNull(), pid)
    pit_pid = F.when(F.col("WAR_pit").isNotNull(), pid)
    nc, kc = F.col("name_cand"), F.col("known_cand")
    first, bat_name, pit_name, stripped = (F.col(c) for c in ("_first", "_bat_name", "_pit_name", "_stripped"))

    def name_key(side: str) -> Column:
        return F.when(F.col(side) == nc["name"], first).otherwise(norm_name(side))

    keyed = fids.withColumns({"_first": norm_name(nc["name"]), "_stripped": strip_id(pid)}).withColumns(
        {"_bat_name": name_key("bat_name"), "_pit_name": name_key("pit_name")})
    rows = F.array(
        _cand("exact", pid, id_src=kc["src"], id_line=kc["line"], id_mlb=kc["mlb"],
              bat_pid=bat_pid, bat=F.col("WAR_bat"), pit_pid=pit_pid, pit=F.col("WAR_pit")),
        _cand("name", first, id_src=nc["src"], id_line=nc["line"], id_mlb=nc["mlb"],
              bat_pid=F.when(bat_name == first, bat_pid), bat=F.col("WAR_bat"),
              pit_pid=F.when(pit_name == first, pit_pid), pit=F.col("WAR_pit")),
        _cand("name", bat_name, bat_pid=F.when(bat_name != first, bat_pid), bat=F.col("WAR_bat")),
        _cand("name", pit_name, pit_pid=F.when(pit_name != first, pit_pid), pit=F.col("WAR_pit")),
        _cand("stripped", stripped, bat_pid=bat_pid, bat=F.col("WAR_bat"),
              pit_pid=pit_pid, pit=F.col("WAR_pit")),
        _cand("truncated", trunc_stripped(stripped), id_src=kc["src"], id_line=kc["line"], id_mlb=kc["mlb"],
              bat_pid=bat_pid, bat=F.col("WAR_bat"), pit_pid=pit_pid, pit=F.col("WAR_pit")),
    )
    flat = keyed.select(F.inline(rows)).where(
        F.col("id_mlb").isNotNull() | F.col("bat_pid").isNotNull() | F.col("pit_pid").isNotNull())
    best = flat.groupBy("key", "kind").agg(  # sorted by the key first, which tells rows apart sooner
        F.min(F.when(F.col("id_mlb").isNotNull(), F.struct("id_src", "id_line", "id_mlb"))).alias("_id"),
        F.count("id_mlb").alias("id_candidates"),
        F.min(F.when(F.col("bat_pid").isNotNull(), F.struct("bat_pid", "bat"))).alias("_bat"),
        F.min(F.when(F.col("pit_pid").isNotNull(), F.struct("pit_pid", "pit"))).alias("_pit"),
    )
    return best.select(
        "kind", "key",
        F.col("_id.id_mlb").alias("mlb"),
        "id_candidates",
        F.col("_bat.bat").alias("bat"),
        F.col("_pit.pit").alias("pit"),
    )


def match_keys(expanded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Inner equi-join of player keys to candidates on (kind, key), with the empty key
    kept out of the shuffle.

    Every player without a name (or whose ID strips to nothing) has the empty key, and
    that can be a large share of all players.  Candidates are unique per (kind, key), so
    the candidates of the empty key are at most one row per kind, four rows: that side is
    broadcast and the empty-key players are matched where they are.  All other keys
    are joined by a shuffle, where adaptive execution can still split a hot name.

    That join is asked for by a hint.  Each player stands in ``expanded`` once per key, but the
    optimizer estimates it from the compressed people file, and would broadcast millions of rows.
    """
    empty = F.col("key") == ""
    hot = expanded.where(empty).join(F.broadcast(candidates.where(empty)), ["key", "kind"], "inner")
    rest = expanded.where(~empty).join(candidates.where(~empty).hint("merge"), ["key", "kind"], "inner")
    return hot.unionByName(rest)


def link_players(players: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate values of every tier for each player.

    players has (playerID, fullName, in_people).  Players with in_people false look up
    their ID by equal key only; their value totals pass all tiers, with '' as the name.
    Output: one row per
    player with in_people, mlb_<tier>, bat_<tier>, pit_<tier>, name_candidates, and
    bat_equal / pit_equal, the totals of the foreign ID equal to the playerID whether
    or not the player is in people.
    """
    in_people = F.col("in_people")
    keys = F.array(
        F.struct(F.lit("exact").alias("kind"), F.col("playerID").alias("key")),
        F.struct(F.lit("name").alias("kind"), norm_name(F.col("fullName")).alias("key")),
        F.struct(F.lit("stripped").alias("kind"), strip_id(F.col("playerID")).alias("key")),
        F.struct(F.lit("truncated").alias("kind"), trunc_id(F.col("playerID")).alias("key")),
    )
    expanded = players.select("playerID", "in_people", F.inline(keys)).where(F.col("key").isNotNull())
    matched = match_keys(expanded, candidates)

    def pick(kind: str, col: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(col)))

    def pick_id(kind: str, col: str) -> Column:
        return F.max(F.when((F.col("kind") == kind) & in_people, F.col(col)))

    aggs = [pick("exact", "mlb").alias("mlb_exact"),
            pick_id("name", "mlb").alias("mlb_name"),
            pick_id("name", "id_candidates").alias("name_candidates"),
            pick_id("truncated", "mlb").alias("mlb_truncated"),
            pick("exact", "bat").alias("bat_equal"),
            pick("exact", "pit").alias("pit_equal")]
    for tier in WAR_TIERS:
        aggs += [pick(tier, "bat").alias(f"bat_{tier}"), pick(tier, "pit").alias(f"pit_{tier}")]
    per_player = matched.groupBy("playerID").agg(*aggs)
    return players.select("playerID", "in_people").join(per_player.hint("merge"), "playerID", "left")


def resolve_tiers(tiers: list[str], values: dict[str, list[str]], tier_col: str) -> list[Column]:
    """Columns choosing, per row, the first tier whose values are not all null.

    values maps an output column to its per-tier input columns, in tier order; the
    chosen tier supplies every output column, so one-sided matches keep the other
    side null.  Returns the output columns plus ``tier_col`` (null when no tier matched).
    """
    present = []
    for i, _ in enumerate(tiers):
        cols = [F.col(v[i]) for v in values.values()]
        cond = cols[0].isNotNull()
        for c in cols[1:]:
            cond = cond | c.isNotNull()
        present.append(cond)
    tier = None
    for name, cond in zip(tiers, present):
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
    out = [tier.alias(tier_col)]
    for name, per_tier in values.items():
        expr = None
        for tname, cond, src in zip(tiers, present, per_tier):
            expr = F.when(cond, F.col(src)) if expr is None else expr.when(cond, F.col(src))
        out.append(expr.alias(name))
    return out


def resolve_cascades(links: DataFrame) -> DataFrame:
    """Both cascades resolved: (playerID, mlbID, id_tier, WAR_bat, WAR_pit, war_tier)
    plus the per-tier columns of link_players."""
    id_cols = resolve_tiers(ID_TIERS, {"mlbID": [f"mlb_{t}" for t in ID_TIERS]}, "id_tier")
    war_cols = resolve_tiers(
        WAR_TIERS,
        {"WAR_bat": [f"bat_{t}" for t in WAR_TIERS], "WAR_pit": [f"pit_{t}" for t in WAR_TIERS]},
        "war_tier",
    )
    return links.select("*", *id_cols, *war_cols)


def people_players(first_rows_names: DataFrame) -> DataFrame:
    """Linkage input from (playerID, fullName): every people player."""
    return first_rows_names.select("playerID", "fullName", F.lit(True).alias("in_people"))


def with_outside_players(people_side: DataFrame, extra_ids: DataFrame) -> DataFrame:
    """Add players known only from facts (not in people), without a name."""
    outside = extra_ids.select("playerID").join(people_side.select("playerID"), "playerID", "left_anti")
    return people_side.unionByName(
        outside.select("playerID", F.lit(None).cast("string").alias("fullName"),
                       F.lit(False).alias("in_people")))


def role_value(role: Column, war_bat: Column, war_pit: Column) -> Column:
    """Pitching total for starters and relievers, batting total otherwise, rounded to
    one decimal by exact binary value.  Never the other side, never a sum."""
    raw = F.when(role.isin("starter", "reliever"), war_pit).otherwise(war_bat)
    return round_binary_half_even(raw, 1)


def shared_external_ids(cascade: DataFrame) -> DataFrame:
    """Players whose resolved external ID is also the resolved ID of another player:
    (playerID, mlbID, tier, sharing), sharing being the number of players holding it.

    One row per player rather than one list per ID: a name shared by many players (an
    empty name, say) can hand one ID to a large share of them, and a per-ID list would
    gather that whole group into one row.  The counts are an aggregate with a map-side
    partial step; they are broadcast only when their estimated size is small, and
    otherwise joined by a shuffle that adaptive execution can split on a hot ID.
    """
    resolved = cascade.where(F.col("mlbID").isNotNull()).select(
        "playerID", "mlbID", F.col("id_tier").alias("tier"))
    counts = resolved.groupBy("mlbID").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") >= 2)
    return resolved.join(small_side(counts), "mlbID", "inner").select("playerID", "mlbID", "tier", "sharing")
