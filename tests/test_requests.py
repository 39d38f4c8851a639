import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from riskloom.fields import APPLICANT_ID, FIELD_NAMES, MODEL_CODES, MODEL_FIELDS
from riskloom.frames import union_by_name
from riskloom.models.bundle import ModelBundle
from riskloom.models.ensemble import Node, TreeEnsemble
from riskloom.plans import serving, serving_sql, shipped, snapshots
from riskloom.serving.edits import score_scenarios
from riskloom.serving.requests import answer, validate
from riskloom.sources.schemas import PREDICTION_LOG, SCORE_REQUESTS
from riskloom.sources.tables import read_table, overwrite_table
from tests.support import assert_same_rows, run_sql

# Synthetic applicant, also used to build the invalid request bodies below.
VALID_INPUTS = dict.fromkeys(FIELD_NAMES, 0.2) | {
    "days_birth": -10000,
    "days_employed": -100,
    "code_gender": "M",
    "name_education_type": "Higher education",
}
VALID_BODY = json.dumps(VALID_INPUTS)

# Predicts default if and only if ext_source_2 is at most 0.5.
STUMP = [Node(0, 0.5, False, 1, 2), Node(value=0.0), Node(value=-1e-6)]
BUNDLE = ModelBundle(TreeEnsemble(FIELD_NAMES, [STUMP]), threshold=0.5)


def save_test_bundle(spark, base_dir, bundle=BUNDLE):
    bundle.save(spark, str(base_dir / "release"))
    return str(base_dir / "release")


def body(**overrides):
    return json.dumps(VALID_INPUTS | overrides)


def make_body_with_members(members):
    return f"{VALID_BODY[:-1]}, {members}}}"


MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    f"[{VALID_BODY}]",
    VALID_BODY[:-1],
    VALID_BODY[:30],
    VALID_BODY + " trailing",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    f"{VALID_BODY},{{}}] trailing",
    f'],"pair":[{VALID_BODY}',
    f'{{}}],"items":[{{}},{VALID_BODY}',
    f"{VALID_BODY},{{}}]}}",
    VALID_BODY.replace('"', "'"),
    make_body_with_members('"own_car_age": NaN'),
    make_body_with_members('"own_car_age": 01'),
    make_body_with_members(""),
]
CASES = dict.fromkeys(MALFORMED_BODIES, ["body:malformed"]) | {
    VALID_BODY: [],
    f"\n {json.dumps(dict(reversed(VALID_INPUTS.items())), indent=1)}\t": [],
    body(note={"ext_source_2": 9}, Ext_Source_2=9, own_car_age=None): [],
    body(ext_source_2="0.5", days_birth=-1e4, ext_source_1=1, ext_source_3=0): [],
    body(days_birth=2**63 - 1): [],
    body(days_birth=10**30): ["days_birth:range"],
    make_body_with_members(r'"code_gender": "\u0046"'): [],
    body(ext_source_2=None): ["ext_source_2:required"],
    VALID_BODY.replace("ext_source_2", "EXT_SOURCE_2"): ["ext_source_2:required"],
    make_body_with_members('"ext_source_2": null'): ["ext_source_2:required"],
    make_body_with_members('"ext_source_2": 7, "ext_source_2": 0.1'): [],
    make_body_with_members('"own_car_age": 1e999'): ["own_car_age:type"],
    body(ext_source_2=1.5): ["ext_source_2:range"],
    body(amt_annuity="not-a-number"): ["amt_annuity:type"],
    body(amt_annuity=""): ["amt_annuity:type"],
    body(amt_annuity=True): ["amt_annuity:type"],
    body(amt_annuity=[1]): ["amt_annuity:type"],
    body(payment_rate=0, days_birth=-0.5, code_gender=1, name_education_type=""): [
        "code_gender:enum",
        "days_birth:type",
        "name_education_type:enum",
        "payment_rate:range",
    ],
}


def test_validate_reports_all_violations(frame):
    validated_rows = (
        validate(frame(enumerate(CASES), "id int, body string")).orderBy("id").collect()
    )
    assert {text: row.violations for text, row in zip(CASES, validated_rows)} == CASES
    assert all(
        row.is_valid == (row.inputs is not None) == (not row.violations)
        for row in validated_rows
    )


def test_validate_preserves_integer_precision(frame):
    requests_df = frame(
        [(body(days_birth=-(2**53) - 1, days_employed=-1e3),)], "body string"
    )
    inputs = validate(requests_df).first().inputs
    assert (inputs.days_birth, inputs.days_employed) == (-(2**53) - 1, -1000)


def test_rejects_model_with_unknown_features(frame):
    incompatible_bundle = ModelBundle(
        TreeEnsemble(("shoe_size",), [STUMP]), threshold=0.5
    )
    with pytest.raises(ValueError, match="shoe_size"):
        answer(frame([], "body string"), incompatible_bundle)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def find_violated_rule(field, value):
    if value is None:
        return field.required and "required"
    if field.codes:
        return value not in list(field.codes) and "enum"
    if isinstance(value, str) and value == value.strip():
        value = parse_strict_json(value)
    if (
        not isinstance(value, float)
        or not math.isfinite(value)
        or (field.whole and value % 1)
    ):
        return "type"
    too_low = field.at_least is not None and value < field.at_least
    too_high = field.at_most is not None and value > field.at_most
    return (
        too_low or too_high or (field.above is not None and value <= field.above)
    ) and "range"


def reference_violations(text):
    record = parse_strict_json(text)
    if not isinstance(record, dict):
        return ["body:malformed"]
    rules = {
        field.name: find_violated_rule(field, record.get(field.name))
        for field in MODEL_FIELDS
    }
    return sorted(f"{name}:{rule}" for name, rule in rules.items() if rule)


def test_validate_matches_strict_parser_on_fuzzed_bodies(frame):
    rng = random.Random(11)
    nested = {"a": [1, {"b": "c"}, None, True], "d": 'e"f'}
    seed_bodies = [
        VALID_BODY,
        body(note=nested, own_car_age=nested, ext_source_1="0.5"),
    ]
    fuzz_tokens = [
        *'{}[],:"\\-+.e0 \t\né',
        "",
        "",
        "null",
        '\\"',
        "\\u12",
        "//",
        "1e999",
    ]
    bodies = []
    for _ in range(20_000):
        text = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randint(0, 2) :]
            )
        bodies.append(text)
    validated_df = validate(
        frame(enumerate(bodies), "id int, body string").repartition(4)
    )
    actual = dict(validated_df.select("id", "violations").collect())
    assert [
        text for i, text in enumerate(bodies) if actual[i] != reference_violations(text)
    ] == []


def test_prediction_uses_unrounded_probability(frame):
    bodies = [body(ext_source_2=0.5), body(ext_source_2=0.6), body(ext_source_2=2)]
    responses_df = answer(
        frame(enumerate(bodies), "id int, body string"), BUNDLE
    ).orderBy("id")
    assert responses_df.select(
        "status_code", "probability", "prediction"
    ).collect() == [
        (200, 0.5, "Likely to default"),
        (200, 0.5, "Not likely to default"),
        (422, None, None),
    ]


def test_serving_twice_logs_each_valid_request_once(spark, small_data, out_dir):
    serving.serve_predictions(spark, small_data, out_dir)
    responses = serving.serve_predictions(spark, small_data, out_dir).collect()
    files = Path(out_dir, "prediction_log.jsonl").glob("day=*/*.json")
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    accepted_ids = sorted(row.request_id for row in responses if row.status_code == 200)
    assert sorted(record["request_id"] for record in records) == accepted_ids
    for record in records:
        assert (
            list(record) == PREDICTION_LOG.names
            and tuple(record["inputs"]) == FIELD_NAMES
        )
        assert (
            datetime.fromisoformat(record["ts"]).tzinfo == UTC
            and record["error"] is None
        )
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_requests.parquet")
    assert (
        rejected_df.filter("size(violations) > 0").count()
        == len(responses) - len(accepted_ids)
        > 0
    )


def test_second_batch_preserves_earlier_rejected_requests(
    spark, frame, tmp_path, out_dir
):
    for name in ("first", "second"):
        requests = [
            (f"{name} {ok}", datetime(2026, 3, 2), "api", VALID_BODY * ok)
            for ok in (0, 1)
        ]
        requests_df = frame(
            [(*request, None, None) for request in requests], SCORE_REQUESTS
        )
        overwrite_table(requests_df, str(tmp_path / name), "score_requests")
        serving.serve_predictions(
            spark, str(tmp_path / name), out_dir, save_test_bundle(spark, tmp_path)
        )
    rejected_df = read_table(spark, out_dir, "rejected_requests")
    assert sorted(row.request_id for row in rejected_df.collect()) == [
        "first 0",
        "second 0",
    ]
    serving.validate_requests(spark, str(tmp_path / "second"), out_dir)
    (record,) = (
        read_table(spark, out_dir, "valid_requests").drop("received_at").collect()
    )
    assert record.asDict() == {"request_id": "second 1", **VALID_INPUTS}


def test_serves_all_requests_from_release_artifacts(
    spark, small_data, tmp_path, out_dir
):
    release_dir = save_test_bundle(
        spark, tmp_path, shipped.load_shipped_bundle(spark, small_data)
    )
    snapshots.serving_snapshots(spark, small_data, release_dir)
    for _ in range(2):
        responses_df = serving.serve_requests(
            spark, small_data, release_dir, release_dir, out_dir
        )
    expected_sql = f"""
        SELECT request_id, if(status_code = 200, 'scored', 'rejected') AS outcome, probability
        FROM ({serving_sql.RESPONSES})
        UNION ALL
        SELECT request_id, outcome, probability_after FROM ({serving_sql.WHAT_IF_SCORES})"""
    columns = ["request_id", "outcome", "probability"]
    assert_same_rows(responses_df.select(columns), run_sql(expected_sql, small_data))
    log_df = spark.read.json(f"{out_dir}/prediction_log.jsonl").withColumn(
        "outcome", lit("scored")
    )
    stored_df = union_by_name([log_df, read_table(spark, out_dir, "unscored_requests")])
    assert_same_rows(stored_df.select(columns), responses_df.select(columns))

    scored_df = shipped.score_unlabelled(
        spark, "no loan tables", out_dir, release_dir, release_dir
    )
    exported_df = spark.read.csv(
        f"{out_dir}/predictions.csv", header=True, inferSchema=True
    )
    assert sorted(exported_df.collect()) == sorted(
        scored_df.drop("prediction").collect()
    )


def test_scenario_outcomes_follow_precedence_order(frame):
    features = [
        float(MODEL_CODES.get(name, {}).get(value, value))
        for name, value in VALID_INPUTS.items()
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FIELD_NAMES)
    applicants_df = frame([(1, *features)], f"{APPLICANT_ID} bigint, {feature_ddl}")
    cases = [
        (1, None, ("scored", False)),
        (1, [], ("scored", False)),
        (1, [("ext_source_2", "5"), ("ext_source_2", " 0,9")], ("scored", True)),
        (1, [("own_car_age", None), ("days_birth", "-9.9")], ("scored", False)),
        (1, [("ext_source_2", "0.9"), ("ext_source_2", " ")], ("rejected", None)),
        (1, [("amt_annuity", "0")], ("rejected", None)),
        (1, [("amt_annuity", "ten"), ("amt_annuity", "10")], ("bad_edit", None)),
        (1, [("code_gender", "")], ("bad_edit", None)),
        (1, [("nickname", "1")], ("bad_edit", None)),
        (1, [None], ("bad_edit", None)),
        (2, [("nickname", "1")], ("not_found", None)),
        (None, [], ("not_found", None)),
    ]
    schema = f"id int, {APPLICANT_ID} bigint, edits array<struct<field string, typed string>>"
    scenarios_df = frame(
        [(case_id, *case[:2]) for case_id, case in enumerate(cases)], schema
    )
    results = (
        score_scenarios(scenarios_df, applicants_df, BUNDLE).orderBy("id").collect()
    )
    assert [(row.outcome, row.decision_changed) for row in results] == [
        case[2] for case in cases
    ]
