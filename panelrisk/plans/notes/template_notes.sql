WITH parts AS (
    SELECT DISTINCT note_id,
           [coalesce(x, 'n/a') FOR x IN
               [bundle.loan_id, bundle.reporting_month, bundle.exception_type_pred]] AS words,
           [coalesce(round(x::text::decimal(38, 25), 2)::text, 'n/a') FOR x IN
               [bundle.prob_default_12m, bundle.trust_score, bundle.anomaly_score]] AS scores,
           [format('{} ({})', coalesce(d.feature, 'n/a'), coalesce(
                if(d.shap < 0, '-', '+') || round(abs(d.shap)::text::decimal(38, 25), 3), 'n/a'))
               FOR d IN bundle.top_drivers[:3]] AS reasons,
           bundle.rules_fired AS rules
    FROM reviewer_notes
)
SELECT note_id, format(
    'Loan {}, {}: 12m default probability {}, trust {}. Drivers: {}. Rules: {}. '
        || 'Anomaly score {}, likely type {}. Recommendation only; a human decides.',
    words[1], words[2], scores[1], scores[2],
    if(len(reasons) > 0, array_to_string(reasons, '; '), 'none'),
    if(len(rules) > 0, array_to_string(rules, ', '), 'none'), scores[3], words[3]) AS template_text
FROM parts
