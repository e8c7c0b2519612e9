-- Which way each loan-month goes at every split of the saved trees.
-- uses: feature_cells
SELECT loan_id, reporting_month, model_name, tree_no, node_no,
       if(coalesce(if(is_number, number <= threshold, list_contains(categories, text)), null_left),
          left_node, right_node) AS child
FROM feature_cells JOIN model_trees USING (feature)
