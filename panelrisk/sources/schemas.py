"""Input table schemas, mapping column names to Spark types in file order.

Months and update times are strings so that unparseable values are preserved and can be reported.
"""

Schema = dict[str, str]

# Servicer-reported fields for one loan-month; also the column layout of a loan tape.
PANEL_SCHEMA: Schema = {
    "loan_id": "string",
    "month_index": "int",
    "reporting_month": "string",
    "origination_month": "string",
    "loan_age_months": "int",
    "remaining_term_months": "int",
    "original_balance": "double",
    "current_balance": "double",
    "interest_rate": "double",
    "credit_score_band": "string",
    "ltv_band": "string",
    "dti_band": "string",
    "state": "string",
    "loan_purpose": "string",
    "occupancy_type": "string",
    "property_type": "string",
    "servicer_name": "string",
    "current_status": "string",
    "days_past_due": "int",
    "modification_flag": "int",
    "prepayment_flag": "int",
    "default_flag": "int",
    "loss_severity_band": "string",
    "last_updated_at": "string",
    "source_system": "string",
    "document_status": "string",
}

LABEL_SCHEMA: Schema = {
    "next_3m_delinquency_flag": "int",
    "next_6m_delinquency_flag": "int",
    "next_12m_default_flag": "int",
    "next_12m_prepayment_flag": "int",
    "next_state": "string",
    "exception_required": "int",
    "exception_type": "string",
}

# The facts that a note about one loan-month may cite.
BUNDLE_SCHEMA: Schema = {
    "loan_id": "string",
    "reporting_month": "string",
    "current_status": "string",
    "days_past_due": "int",
    "prob_default_12m": "double",
    "trust_score": "double",
    "anomaly_score": "double",
    "exception_type_pred": "string",
    "rules_fired": "array<string>",
    "top_drivers": "array<struct<feature:string,shap:double>>",
    "artifact_ids": "array<string>",
}

# The fixed output schema of a scored portfolio.
SCORED_PORTFOLIO_SCHEMA: Schema = {
    "loan_id": "string",
    "reporting_month": "string",
    "prob_delinq_3m": "double",
    "prob_delinq_6m": "double",
    "prob_default_12m": "double",
    "prob_prepay_12m": "double",
    "next_state_pred": "string",
    "anomaly_score": "double",
    "exception_required_prob": "double",
    "exception_type_pred": "string",
    "top_drivers": "string",
    "recommended_action": "string",
    "confidence": "double",
}


def to_ddl(schema: Schema) -> str:
    """Format `schema` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Format `schema` as a DDL struct type for a nested column."""
    return (
        "struct<" + ",".join(f"{name}:{dtype}" for name, dtype in schema.items()) + ">"
    )


TABLE_SCHEMAS: dict[str, Schema] = {
    "loan_months": {"record_id": "bigint", **PANEL_SCHEMA, **LABEL_SCHEMA},
    "loans": {
        "loan_id": "string",
        "origination_month": "string",
        "original_balance": "double",
        "interest_rate": "double",
        "original_term_months": "int",
        "credit_score_band": "string",
        "ltv_band": "string",
        "dti_band": "string",
        "state": "string",
        "loan_purpose": "string",
        "occupancy_type": "string",
        "property_type": "string",
        "servicer_name": "string",
        "vintage": "string",
    },
    "servicer_updates": {
        "loan_id": "string",
        "update_month": "string",
        "reported_balance": "double",
        "reported_status": "string",
        "reported_interest_rate": "double",
        "update_source": "string",
        "update_timestamp": "string",
    },
    "audit_findings": {
        "loan_id": "string",
        "reporting_month": "string",
        "finding_type": "string",
    },
    "score_log": {
        "loan_id": "string",
        "reporting_month": "string",
        "linear_delinq_3m": "double",
        "trees_delinq_3m": "double",
        "linear_delinq_6m": "double",
        "trees_delinq_6m": "double",
        "linear_default_12m": "double",
        "trees_default_12m": "double",
        "linear_prepay_12m": "double",
        "trees_prepay_12m": "double",
        "p_current": "double",
        "p_dpd30": "double",
        "p_dpd60": "double",
        "p_dpd90": "double",
        "p_default": "double",
        "p_prepaid": "double",
        "outlier_raw": "double",
        "exception_prob": "double",
        "exception_type_pred": "string",
    },
    "tape_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "reviewer_notes": {
        "note_id": "bigint",
        "written_at": "timestamp",
        "writer": "string",
        "bundle": to_struct_ddl(BUNDLE_SCHEMA),
        "note_text": "string",
    },
    "macro_scenarios": {
        "scenario": "string",
        "delinquency_hazard_multiplier": "double",
        "default_hazard_multiplier": "double",
        "prepayment_multiplier": "double",
        "rate_shift_bps": "int",
        "unemployment_shift_pct": "double",
        "hpi_shift_pct": "double",
        "description": "string",
    },
    "pack_documents": {"file_name": "string", "file_text": "string"},
    "model_weights": {
        "model_name": "string",
        "outcome": "string",
        "feature": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
    },
    "model_trees": {
        "model_name": "string",
        "tree_no": "bigint",
        "node_no": "bigint",
        "feature": "string",
        "threshold": "double",
        "categories": "array<string>",
        "null_left": "boolean",
        "left_node": "bigint",
        "right_node": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
    },
}
