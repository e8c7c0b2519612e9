-- Shapley values straight from their definition, leaf by leaf: a sum over all subsets of the
-- features on the leaf's path. Sets of features are bit masks.
-- uses: split_turns
WITH RECURSIVE nodes AS (
    FROM model_trees WHERE model_name = 'default_12m'
), links AS (
    SELECT tree_no, a.node_no, b.node_no AS child, a.feature, b.cover / a.cover AS share
    FROM nodes a JOIN nodes b USING (tree_no)
    WHERE b.node_no IN (a.left_node, a.right_node)
), steps AS (
    SELECT links.*, child AS leaf, leaf_value
    FROM links JOIN nodes ON nodes.tree_no = links.tree_no AND nodes.node_no = child
    WHERE left_node < 0
    UNION ALL
    SELECT links.*, leaf, leaf_value
    FROM steps JOIN links ON links.tree_no = steps.tree_no AND links.child = steps.node_no
), players AS (
    SELECT tree_no, leaf, leaf_value, feature, product(share) AS share,
           1 << (row_number() OVER (path ORDER BY feature) - 1) AS bit, count(*) OVER path AS size
    FROM steps
    GROUP BY tree_no, leaf, leaf_value, feature
    WINDOW path AS (PARTITION BY tree_no, leaf)
), worths AS (
    SELECT tree_no, leaf, followed, known,
           max(leaf_value) * product(if(known & bit = 0, share, sign(followed & bit))) AS worth
    FROM players, range(1 << size) a(followed), range(1 << size) b(known)
    GROUP BY ALL
), shapley AS (
    SELECT tree_no, leaf, followed, feature,
           sum((b.worth - a.worth) * gamma(bit_count(a.known) + 1)
               * gamma(size - bit_count(a.known)) / gamma(size + 1)) AS part
    FROM players JOIN worths a USING (tree_no, leaf) JOIN worths b USING (tree_no, leaf, followed)
    WHERE a.known & bit = 0 AND b.known = a.known + bit
    GROUP BY ALL
), patterns AS (
    SELECT loan_id, reporting_month, tree_no, leaf,
           bit_or(bit) - bit_or(if(turns.child = steps.child, 0, bit)) AS followed
    FROM steps
    JOIN players USING (tree_no, leaf, feature)
    JOIN split_turns turns USING (tree_no, node_no)
    WHERE model_name = 'default_12m'
    GROUP BY ALL
)
SELECT loan_id, reporting_month, feature, sum(part) AS contribution, base_margin,
       base_margin + sum(contribution) OVER (PARTITION BY loan_id, reporting_month) AS margin
FROM patterns JOIN shapley USING (tree_no, leaf, followed),
     (SELECT sum(a.leaf_value * a.cover / b.cover) AS base_margin
      FROM nodes a JOIN nodes b USING (tree_no) WHERE a.left_node < 0 AND b.node_no = 0)
GROUP BY loan_id, reporting_month, feature, base_margin
