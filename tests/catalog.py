"""Maps each query that is expressible in SQL to its reference SQL."""

from moundline.queries import (
    features,
    forecasts,
    players,
    steps,
    steps_sql,
)

STEPS = {
    steps.csv_scan: steps_sql.VALID_CHUNK_ROWS,
    steps.scan_excluding: steps_sql.VALID_SOURCE_ROWS,
    steps.season_from_filename: steps_sql.FILE_SEASONS,
    steps.parquet_scan: steps_sql.CONFORMED_DOWNLOAD,
    steps.csv_sink: steps_sql.FEED_AS_CSV,
    steps.parquet_sink: steps_sql.CLEANED_PITCHES,
    steps.season_windows: steps_sql.DELIVERY_WINDOWS,
    steps.window_label: steps_sql.DELIVERY_WINDOW_NAMES,
    steps.incremental_ingest: steps_sql.CHUNKS_BY_RUN,
    steps.union_by_name: steps_sql.UNIONED_DOWNLOADS,
    steps.select_available: steps_sql.AVAILABLE_COLUMNS,
    steps.select_features: steps_sql.MODEL_COLUMNS,
    steps.drop_null_targets: steps_sql.LABELLED_DELIVERIES,
    steps.exclude_noncompetitive: steps_sql.COMPETITIVE_DELIVERIES,
    steps.filter_equals: steps_sql.TWO_STRIKE_DELIVERIES,
    steps.dedupe_pitches: steps_sql.FIRST_DELIVERIES,
    steps.clean_pitches: steps_sql.CLEANED_PITCHES,
    steps.runner_flags: steps_sql.RUNNER_FLAGS,
    steps.encode_binary: steps_sql.SIDE_CODES,
    steps.whiff_flag: steps_sql.WHIFF_FLAGS,
    steps.fastball_flag: steps_sql.FASTBALL_FLAGS,
    steps.late_inning_flag: steps_sql.LATE_INNING_FLAGS,
    steps.score_diff: steps_sql.SCORE_DIFFS,
    steps.parse_date: steps_sql.GAME_DAYS,
    steps.count_label: steps_sql.COUNT_LABELS,
    steps.sort_chronological: steps_sql.TIME_POSITIONS,
    steps.sort_by_at_bat: steps_sql.MASTER_POSITIONS,
    steps.sort_by_batter: steps_sql.BATTER_POSITIONS,
    steps.preview: steps_sql.MASTER_PREVIEW,
    steps.prev_pitch: steps_sql.PREVIOUS_PITCHES,
    steps.whiff_rate_prior: steps_sql.UNFILLED_WHIFF_RATES,
    steps.ff_usage_prior: steps_sql.UNFILLED_FF_USAGE,
    steps.impute_season_mean: steps_sql.FILLED_WHIFF_RATES,
    steps.fill_constant: steps_sql.FILLED_FF_USAGE,
    steps.whiff_rate_inclusive: steps_sql.MASTER_WHIFF_RATES,
    steps.ff_usage_expanding: steps_sql.MASTER_FF_USAGE,
    steps.pitcher_profile: steps_sql.PITCHER_TOTALS,
    steps.rename_and_drop: steps_sql.PITCHER_MEANS,
    steps.league_medians: steps_sql.LEAGUE_MEDIANS,
    steps.join_pitcher_profile: steps_sql.PITCHES_WITH_MEANS,
    steps.impute_median: steps_sql.PITCHES_WITH_FILLED_MEANS,
    steps.pitcher_style: steps_sql.PITCHES_WITH_STYLES,
    steps.batter_weak_zone: steps_sql.OBSERVED_WEAK_ZONES,
    steps.join_weak_zone: steps_sql.PITCHES_WITH_WEAK_ZONES,
    steps.pitcher_repertoire: steps_sql.REPERTOIRE_CODES,
    steps.row_counts: steps_sql.SEASON_SIZES,
    steps.null_zero_profile: steps_sql.RATE_NULL_ZERO_COUNTS,
    steps.zone_distribution: steps_sql.ZONE_SHARES,
    steps.top_zones: steps_sql.TOP_ZONES,
    steps.chase_rate: steps_sql.SEASON_CHASE_RATES,
    steps.format_percent: steps_sql.FORMATTED_CHASE_SHARES,
    steps.mask_probabilities: steps_sql.ZEROED_FORECASTS,
    steps.renormalize: steps_sql.NORMALIZED_FORECASTS,
    steps.argmax_class: steps_sql.BEST_CODES,
    steps.top_k_classes: steps_sql.TOP_CODES,
    steps.top1_accuracy: steps_sql.TOP1_ACCURACY,
    steps.top3_accuracy: steps_sql.TOP3_ACCURACY,
    steps.encode_categories: steps_sql.ENCODED_PITCHES,
}
