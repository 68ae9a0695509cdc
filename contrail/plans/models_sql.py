"""DuckDB reference queries for model plans with exact results. The other plans are tested against invariants."""

MODEL_REGISTRY_UPDATE = """
    SELECT run_id, model_name, model_type, strftime(make_timestamp(epoch_us(trained_at)), '%Y%m%d_%H%M') AS version,
           training_rows, metric_name, metric_value, artifact_path, trained_at,
           row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, run_id DESC) = 1 AS is_active
    FROM model_runs
"""

DATABASE_MODEL_REGISTRY = f"""{MODEL_REGISTRY_UPDATE}
    WHERE length(model_name) <= 128 AND greatest(length(model_type), length(metric_name), 0) <= 64
"""
