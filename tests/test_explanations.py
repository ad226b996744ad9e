import pytest

from gradecast.models.explanations import explain, build_rule_table
from gradecast.models.tree_design import TreeDesign
from gradecast.models.tree_scoring import route_to_leaves
from gradecast.models.tree_structure import leaves_with_paths, with_foils
from gradecast.plans.explaining import explain_one_sample
from gradecast.runtime import local_table
from tests.support import rows_of, source_rows

FEATURES = ["mean_score", "first_score", "clicks_1", "clicks_2"]
DESIGN = TreeDesign(columns_at=lambda months: FEATURES)

SPLITS = {
    0: (1, 6, "mean_score", 55),
    1: (2, 3, "clicks_1", 150),
    3: (4, 5, "mean_score", 45),
    6: (7, 8, "first_score", 50),
    8: (9, 12, "clicks_2", 100),
    9: (10, 11, "clicks_2", 40),
}
LEAVES = {
    2: (40, 5),
    4: (20, 10),
    5: (10, 15),
    7: (20, 10),
    10: (4, 10),
    11: (3, 20),
    12: (3, 30),
}


def create_nodes_df(spark, splits=SPLITS, leaves=LEAVES):
    rows = [(1, 2, node_id, *split, 1, 1) for node_id, split in splits.items()]
    rows += [
        (1, 2, node_id, -1, -1, "", -2, *weighted_counts)
        for node_id, weighted_counts in leaves.items()
    ]
    return spark.createDataFrame(source_rows("stored_trees", rows))


def route_students(spark, nodes_df, students, design=DESIGN):
    schema = f"id int, months int, region string, {', '.join(f'{name} int' for name in FEATURES)}"
    students_df = local_table(
        spark, [(n, 2, None, *values) for n, values in enumerate(students)], schema
    )
    return route_to_leaves(students_df, nodes_df, ["id"], design)


def explain_students(spark, nodes_df, *students, design=DESIGN):
    df = explain(
        route_students(spark, nodes_df, students, design),
        build_rule_table(nodes_df, design),
        ["id"],
    )
    return df.orderBy("id").collect()


def format_rules(rules):
    return [f"{rule.feature} {rule.wording}" for rule in rules]


def test_finds_nearest_foil_fork_node_and_distance_per_leaf(spark):
    foils_df = with_foils(leaves_with_paths(create_nodes_df(spark)))
    assert rows_of(foils_df, "leaf_no", "foil_no", "fork_no", "distance") == [
        (2, 5, 1, 2),
        (4, 5, 3, 1),
        (5, 4, 3, 1),
        (7, 12, 6, 2),
        (10, 7, 6, 3),
        (11, 7, 6, 3),
        (12, 7, 6, 2),
    ]


def test_ties_resolve_to_fail_class_and_leftmost_foil(spark):
    splits = {0: (1, 2, "clicks_1", 1), 2: (3, 4, "clicks_1", 2)}
    nodes_df = create_nodes_df(spark, splits, {1: (2, 2), 3: (0, 1), 4: (0, 1)})
    foils_df = with_foils(leaves_with_paths(nodes_df))
    assert rows_of(foils_df, "leaf_no", "prediction", "foil_no") == [
        (1, 0, 3),
        (3, 1, 1),
        (4, 1, 1),
    ]


def test_contrastive_and_supporting_rules(spark):
    students = [(40, 35, 100, 0), (55, 35, 150, 0), (70, 80, 0, 60), (70, 50, 0, 120)]
    rows = explain_students(spark, create_nodes_df(spark), *students)
    assert [
        (row.leaf_no, format_rules(row.contrastive), format_rules(row.supporting))
        for row in rows
    ] == [
        (2, ["clicks_1 larger than 150.0", "mean_score larger than 45.0"], []),
        (2, ["clicks_1 larger than 150.0"], []),
        (
            11,
            ["first_score smaller or equal to 50.0"],
            ["clicks_2 between 40.0 and 100.0"],
        ),
        (7, ["first_score larger than 50.0"], []),
    ]
    assert rows[1].path == [
        (0, "The mean score was smaller or equal to 55.0 for the sample, namely 55.0."),
        (1, "The clicks 1 was smaller or equal to 150.0 for the sample, namely 150.0."),
    ]


def test_single_leaf_tree_has_empty_path_and_rules(spark):
    (row,) = explain_students(
        spark, create_nodes_df(spark, {}, {0: (1, 2)}), (0, 0, 0, 0)
    )
    assert (row.leaf_no, row.prediction, row.foil_no, row.distance) == (
        0,
        1,
        None,
        None,
    )
    assert row.path == row.rules == row.contrastive == row.supporting == []


def test_single_class_tree_has_path_rules_but_no_contrastive_rules(spark):
    nodes_df = create_nodes_df(
        spark, {0: (1, 2, "region__nan", 0.5)}, {1: (2, 1), 2: (3, 1)}
    )
    (row,) = explain_students(spark, nodes_df, (0, 0, 0, 0))
    assert format_rules(row.rules) == ["region__nan larger than 0.5"]
    assert (row.foil_no, row.contrastive, row.supporting) == (None, [], [])


@pytest.mark.parametrize(
    "design, message",
    [
        (TreeDesign(DESIGN.columns_at, max_depth=2), "more than 2 splits deep"),
        (TreeDesign(lambda months: FEATURES[:3]), "unknown feature clicks_2"),
    ],
)
def test_raises_when_tree_is_incompatible_with_design(spark, design, message):
    with pytest.raises(Exception, match=message):
        explain_students(spark, create_nodes_df(spark), (70, 80, 0, 60), design=design)


def test_text_report_contains_all_explanation_sentences(spark, awkward, tmp_path):
    (row,) = explain_one_sample(spark, awkward, str(tmp_path), 2, 4, index=0).collect()
    report = "".join(
        file.read_text() for file in tmp_path.glob("explanation_text/*.txt")
    )
    assert str(row.id_student) in report and row.contrastive
    assert all(step.sentence in report for step in row.path)
    assert all(f"is not {rule.wording}; it's" in report for rule in row.contrastive)
    assert all(
        f"was {rule.wording} for the sample" in report for rule in row.supporting
    )
