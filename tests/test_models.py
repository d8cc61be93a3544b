"""Test fits, sketches and ML models against reference implementations, synthetic ground truth or held-out rows."""

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.functions.photometry import INFRARED_BANDS
from skyledger.plain_sql import build_plain_sql
from skyledger.plans.matching.probabilities import compute_counterpart_probabilities
from skyledger.plans.photometry import (
    blackbody_fits,
    color_families,
    color_space,
    distributions,
    imputation,
    locus,
)
from skyledger.plans.voting import prediction, subject_votes
from skyledger.plans.voting.confusion_model import fit_confusion_model
from skyledger.sources.database import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
    spy_on_shuffles,
)

MAGNITUDE_COLUMNS = [band.magnitude for band in INFRARED_BANDS]
WAVELENGTHS, ZERO_POINTS = np.array(
    [(band.wavelength_um, band.zero_point_jy) for band in INFRARED_BANDS]
).T


@pytest.fixture(scope="module")
def release(data_dir):
    return (
        pq.read_table(f"{data_dir}/survey.parquet").to_pandas().set_index("designation")
    )


@pytest.fixture(scope="module")
def colors(release):
    valid_magnitudes = release[MAGNITUDE_COLUMNS][
        release[MAGNITUDE_COLUMNS]
        .apply(lambda column: column.between(-30, 50))
        .all(axis=1)
    ]
    return valid_magnitudes.diff(-1, axis=1).iloc[:, :-1]


def planck(kelvin):
    return 1 / (
        WAVELENGTHS**3
        * np.expm1(14387.77 / (WAVELENGTHS * np.asarray(kelvin)[..., None]))
    )


def make_source_row(source_id, fluxes, error=0.02):
    magnitudes = -2.5 * np.log10(fluxes / ZERO_POINTS)
    return {
        "id": source_id,
        **dict(zip(MAGNITUDE_COLUMNS, magnitudes)),
        **{band.error: error for band in INFRARED_BANDS},
    }


@pytest.mark.parametrize("decimals", [3, 12])
def test_sigma_clipping_matches_iterative_reference(spark, decimals):
    rng = np.random.default_rng(0)
    w1 = rng.uniform(7, 9, 6000).round(decimals)
    w4 = (
        w1
        - np.where(
            rng.uniform(size=6000) < 0.7,
            rng.normal(0, 0.02, 6000),
            rng.exponential(1, 6000),
        )
    ).round(decimals)
    edge_cases = [
        {"w1mpro": -0.5, "w4mpro": 1.0},
        {"w1mpro": 7.5, "w4mpro": float("nan")},
        {"w1mpro": 51.0, "w4mpro": 1.0},
    ]
    rows = [{"w1mpro": a, "w4mpro": b} for a, b in zip(w1, w4)]

    expected = [(-1, 1, 1, -1.5, 0.0, 0)]
    for w1_bin in np.unique(np.floor(w1)):
        inliers = bin_colors = (w1 - w4)[np.floor(w1) == w1_bin]
        while (
            is_outlier := abs(inliers - inliers.mean()) > 2.5 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
        expected.append(
            (
                w1_bin,
                len(bin_colors),
                len(inliers),
                inliers.mean(),
                inliers.std(),
                (bin_colors > inliers.max()).sum(),
            )
        )
    assert collect_sorted_tuples(
        locus.sigma_clip_colors(make_df(spark, "survey", rows + edge_cases), 2.5)
    ) == [pytest.approx(row, rel=1e-9) for row in expected]


def test_principal_components_diagonalize_covariance(spark, data_dir, colors):
    result = np.array(
        collect_sorted_tuples(color_space.color_principal_components(spark, data_dir))
    )
    eigenvalues = result[:, 1]
    variance_ratios = result[:, 2]
    eigenvectors = result[:, 3:]
    assert eigenvectors @ np.cov(colors.T) @ eigenvectors.T == pytest.approx(
        np.diag(eigenvalues), abs=1e-10
    )
    assert list(eigenvalues) == sorted(
        eigenvalues, reverse=True
    ) and variance_ratios == pytest.approx(eigenvalues / eigenvalues.sum())
    assert eigenvectors.max(axis=1) == pytest.approx(abs(eigenvectors).max(axis=1))


def test_outliers_use_per_group_mahalanobis_distance(spark, data_dir, release, colors):
    expected = {}
    for is_extended, group in colors.groupby(release.ext_flg > 0):
        centered = group - group.mean()
        distances = np.sqrt(
            (centered.to_numpy() @ np.linalg.inv(np.cov(group.T)) * centered).sum(
                axis=1
            )
        )
        expected |= {
            (name, is_extended): value
            for name, value in distances[distances > 5].items()
        }
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(color_space.color_outliers(spark, data_dir))
    } == pytest.approx(expected)


def test_singular_covariance_yields_no_outliers(spark):
    rows = [
        {
            "designation": str(n),
            **dict.fromkeys(MAGNITUDE_COLUMNS, 8.1),
            "w4mpro": 0.1 if n else 40.0,
        }
        for n in range(100)
    ]
    assert color_space.find_color_outliers(
        color_space.compute_source_colors(make_df(spark, "survey", rows)), 5
    ).isEmpty()


def test_clusters_are_compact_and_converged(spark, data_dir, colors):
    result = (
        color_families.cluster_source_colors(spark, data_dir)
        .toPandas()
        .set_index("designation")
        .loc[colors.index]
    )
    centroids = colors.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        colors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert result.center_distance.to_numpy() == pytest.approx(
        distances[range(len(colors)), result.cluster_no]
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.99
    assert (result.center_distance**2).sum() < 0.2 * colors.var(ddof=0).sum() * len(
        colors
    )


@pytest.mark.parametrize("n_vectors", [1, 4, 6])
def test_each_distinct_color_gets_own_cluster_up_to_k(spark, n_vectors):
    rows = [
        {
            "designation": str(n),
            **dict.fromkeys(MAGNITUDE_COLUMNS, 8.0),
            "w4mpro": 0.1 * min(n, n_vectors - 1),
        }
        for n in range(1000)
    ]
    clusters = color_families.assign_clusters(
        color_space.compute_source_colors(make_df(spark, "survey", rows)), 6, 0
    ).toPandas()
    assert (
        set(clusters.cluster_no) == set(range(n_vectors))
        and clusters.center_distance.max() < 1e-9
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, release):
    zones = np.ceil(release.glat.astype(float) / 30) * 30 - 30
    rows = collect_rows(distributions.approx_magnitude_quantiles(spark, data_dir))
    assert len(rows) == zones.nunique() * 7 * 5
    for row in rows:
        values = release[row["column_name"]][zones == row["zone_low"]]
        values = values[np.isfinite(values)]
        target_rank = row["n_values"] * row["percent"] / 100
        assert row["n_values"] == len(values) and row["magnitude"] in values.to_numpy()
        tolerance = 0.001 * len(values) + 1
        assert (
            (values < row["magnitude"]).sum() + 1 - tolerance
            <= target_rank
            <= (values <= row["magnitude"]).sum() + tolerance
        )


def test_subjects_per_label_estimate_ignores_duplicate_votes(spark):
    votes = spark.range(300_000).selectExpr(
        "string(id % 100000) AS ddid",
        "CASE WHEN id < 3 THEN '' WHEN id % 2 = 0 THEN 'good' END AS classified_as",
    )
    assert collect_sorted_tuples(subject_votes.estimate_subjects_per_label(votes)) == [
        (None, 150_001, pytest.approx(50_001, rel=0.03)),
        ("", 3, 3),
        ("good", 149_998, pytest.approx(50_000, rel=0.03)),
    ]


def test_finds_frequent_subjects_when_cardinality_exceeds_sketch_capacity(spark):
    subject_expr = """CASE
        WHEN id % 3 = 0 THEN 'practice' WHEN id % 600 IN (1, 2, 4) THEN 'just in' WHEN id % 255 = 5 THEN 'just out'
        ELSE string(id)
    END"""
    frequent_subjects = collect_sorted_tuples(
        subject_votes.find_frequent_subjects(
            spark.range(600_000).selectExpr(f"{subject_expr} AS ddid"), 0.005
        )
    )
    assert frequent_subjects == [
        ("just in", pytest.approx(3000, abs=600), 600_000),
        ("practice", pytest.approx(200_000, abs=600), 600_000),
    ]


def test_star_temperatures_minimize_chi_square(spark):
    rng = np.random.default_rng(0)
    rows = [
        make_source_row(n, planck(kelvin) * rng.lognormal(0, 0.02, 7))
        for n, kelvin in enumerate([600, 1500, 3000, 5800, 12000, 1e7])
    ]
    rows[2] |= {"h_m_2mass": float("nan"), "k_msig_2mass": 0.0}
    rows[5]["j_m_2mass"] -= 1
    too_few_bands_row = make_source_row(9, planck(5000)) | {
        "j_m_2mass": None,
        "h_m_2mass": 51.0,
        "w1sigmpro": 11.0,
    }
    fits = collect_sorted_tuples(
        blackbody_fits.compute_star_fits(
            make_df(spark, "sed", [*rows, too_few_bands_row])
        )
    )

    grid = np.geomspace(1000, 30000, 200_001)
    models = -2.5 * np.log10(planck(grid) / ZERO_POINTS)
    for row, fit in zip(rows, fits, strict=True):
        band_indices = [0, 3, 4] if row["id"] == 2 else [0, 1, 2, 3, 4]
        residuals = (np.array([row[name] for name in MAGNITUDE_COLUMNS]) - models)[
            :, band_indices
        ]
        best_index = residuals.var(axis=1).argmin()
        assert fit == pytest.approx(
            (
                row["id"],
                len(band_indices),
                grid[best_index],
                models[best_index, -1] + residuals[best_index].mean(),
            ),
            rel=2e-5,
        )


def test_dust_fit_recovers_true_parameters_within_reported_errors(spark):
    rng = np.random.default_rng(1)
    true_params = np.c_[
        rng.uniform(4000, 8000, 200),
        rng.uniform(150, 400, 200),
        10 ** rng.uniform(-2.5, -1.5, 200),
    ]
    true_params[150:, 2] = 0
    rows = [
        make_source_row(
            n,
            (
                planck(t_star)
                + luminosity_ratio * (t_star / t_dust) ** 4 * planck(t_dust)
            )
            * rng.lognormal(0, 0.03, 7),
        )
        for n, (t_star, t_dust, luminosity_ratio) in enumerate(true_params)
    ]
    sed = make_df(spark, "sed", [*rows, {"id": 999, "w1mpro": 8.0}])
    fits = (
        blackbody_fits.compute_dust_fits(
            sed, make_df(spark, "catalog_entries", []), 1.0
        )
        .orderBy("id")
        .toPandas()
    )
    assert (
        len(fits) == 200
        and fits.has_dust[:150].all()
        and fits.has_dust[150:].mean() < 0.05
    )
    for name, expected in zip(
        ["star_kelvin", "dust_kelvin", "fractional_luminosity"], true_params[:150].T
    ):
        fitted = fits[name][:150]
        error = fits[f"{name}_error"][:150]
        assert (abs(fitted - expected) < 2.5 * error).mean() > 0.9 and (
            error / fitted
        ).median() < 0.15


def test_imputed_k_beats_constant_color_baseline_without_target_leakage(
    spark, data_dir, release, tmp_path
):
    result = (
        imputation.impute_k_magnitudes(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .set_index("designation")
    )
    rmse = np.sqrt(((result.predicted_k - result.observed_k) ** 2).mean())
    assert (
        np.isfinite(result.predicted_k).all()
        and rmse < 0.8 * (result.observed_k - release.w1mpro).std()
    )
    assert json.loads((tmp_path / "quality.json").read_text())[
        "rms_error"
    ] == pytest.approx(rmse)

    designation = result.observed_k.idxmax()
    survey = read_table(spark, data_dir, "survey")
    perturbed = survey.withColumn(
        "k_m_2mass",
        survey.k_m_2mass + 30 * (survey.designation == designation).cast("int"),
    )
    predicted = dict(
        collect_sorted_tuples(
            imputation.predicted_k(perturbed, 3), "designation", "predicted_k"
        )
    )
    assert predicted[designation] == pytest.approx(result.predicted_k[designation])


def test_good_sources_score_higher_on_held_out_folds(spark, data_dir, tmp_path):
    scored = collect_rows(
        prediction.predict_good_sources(spark, data_dir, output_dir=str(tmp_path))
    )
    labels_sql = f"""
        SELECT id, IF(count(classified_as) >= 5, avg((classified_as = 'good')::INT) > 0.5, NULL) AS is_good
        FROM sed LEFT JOIN ({build_plain_sql("votes_on_sources")}) USING (id) GROUP BY id"""
    assert {row["id"]: row["is_good"] for row in scored} == {
        row["id"]: row["is_good"]
        for row in fetch_sql_rows(connect_duckdb(data_dir), labels_sql)
    }
    assert all(0 <= row["score"] <= 1 for row in scored)

    roc_auc = np.greater.outer(
        *(
            [row["score"] for row in scored if row["is_good"] is label]
            for label in (True, False)
        )
    ).mean()
    assert roc_auc > 0.72
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(roc_auc, abs=0.005)


def test_match_probabilities_are_calibrated_and_beat_nearest_neighbor(spark):
    rng = np.random.default_rng(2)
    sources, entries, true_ids = [], [], set()
    for n in range(1200):
        ra, w1 = 1 + n / 4, rng.uniform(6, 11)
        sources.append({"id": n, "ra": ra, "dec": 0, "w1mpro": w1 if n % 50 else None})
        neighbors = [
            (*rng.uniform(-60, 60, 2), rng.uniform(12, 20))
            for _ in range(150 if n % 4 == 0 else 5)
        ]
        if rng.uniform() < 0.6:
            true_ids.add(len(entries) + len(neighbors))
            neighbors.append((*rng.normal(0, 1.2, 2), w1 + 2 + rng.normal(0, 0.4)))
        for ra_offset, dec_offset, magnitude in neighbors:
            entries.append(
                {
                    "cat_id": len(entries),
                    "cat_name": "urat",
                    "raj2000": ra + ra_offset / 3600,
                    "dej2000": dec_offset / 3600,
                    "vmag": magnitude,
                }
            )

    matches = compute_counterpart_probabilities(
        make_df(spark, "sed", sources),
        make_df(spark, "catalog_entries", entries).cache(),
        5.0,
    ).toPandas()
    is_true_match = matches.cat_id.isin(true_ids)
    is_nearest = matches.sep_arcsec == matches.groupby("file_id").sep_arcsec.transform(
        "min"
    )
    assert matches.probability.sum() == pytest.approx(is_true_match.sum(), rel=0.03)
    assert ((matches.probability > 0.5) != is_true_match).sum() < (
        is_nearest != is_true_match
    ).sum() / 3
    totals = (
        matches.groupby("file_id").probability.transform("sum")
        + matches.no_match_probability
    )
    assert totals.to_numpy() == pytest.approx(1)


def test_match_probabilities_support_unknown_catalogs(spark):
    entries = [
        {"cat_id": n, "cat_name": name, "raj2000": 1.0, "dej2000": 0.0}
        for n, name in enumerate(["hip", "own"])
    ]
    sed = make_df(spark, "sed", [{"id": 1, "ra": 1, "dec": 0}])
    matches = compute_counterpart_probabilities(
        sed, make_df(spark, "catalog_entries", entries), 5.0
    )
    assert collect_sorted_tuples(matches.where("probability > 0.9"), "cat_name") == [
        ("hip",),
        ("own",),
    ]


def test_confusion_model_handles_rare_labels_and_many_classes(spark, caplog):
    # Synthetic votes: 700 good subjects, 10 rare ones, and 20 more classes that one in ten volunteers mislabels.
    true_label_expr = "CASE WHEN id < 700 THEN 'good' WHEN id < 710 THEN 'rare' ELSE string(id % 20) END AS truth"
    subjects = spark.range(1010).selectExpr("string(id) AS ddid", true_label_expr)
    votes = subjects.selectExpr("*", "explode(sequence(0, 9)) AS user").selectExpr(
        "ddid",
        "string(user) AS user_name",
        "IF(ddid >= 710 AND ddid % 10 = user, 'good', truth) AS classified_as",
    )
    model = fit_confusion_model(votes)
    assert model.has_converged and collect_sorted_tuples(
        model.subjects, "ddid", "true_label"
    ) == collect_sorted_tuples(subjects)
    assert (
        not fit_confusion_model(votes, max_passes=1).has_converged
        and "not converged" in caplog.text
    )


def test_confusion_model_recovers_true_matrices_and_beats_majority_vote(spark):
    # Synthetic volunteers: three are accurate, four guess at random, and one always labels "multiple" as "good".
    rng = np.random.default_rng(3)
    labels = ["empty", "good", "multiple"]
    confusion_matrices = {
        **{f"careful {n}": 0.85 * np.eye(3) + 0.05 for n in range(3)},
        **{f"guessing {n}": np.full((3, 3), 1 / 3) for n in range(4)},
        "lenient": np.eye(3)[[0, 1, 1]],
    }
    true_classes = rng.integers(0, 3, 400)
    votes = [
        (str(n), user, labels[rng.choice(3, p=matrix[true_class])])
        for n, true_class in enumerate(true_classes)
        for user, matrix in confusion_matrices.items()
    ]
    votes_df = spark.createDataFrame(
        [*votes, ("lone", "newcomer", "typo")],
        "ddid string, user_name string, classified_as string",
    )
    model = fit_confusion_model(votes_df)

    model_labels = dict(collect_sorted_tuples(model.subjects, "ddid", "true_label"))
    majority_labels = (
        votes_df.toPandas()
        .groupby("ddid")
        .classified_as.agg(lambda given_labels: given_labels.mode()[0])
    )
    error_counts = [
        sum(
            predicted[str(n)] != labels[true_class]
            for n, true_class in enumerate(true_classes)
        )
        for predicted in (model_labels, majority_labels)
    ]
    assert len(model_labels) == 401 and error_counts[0] < min(20, error_counts[1] / 2)

    probabilities = (
        model.volunteers.toPandas()
        .set_index(["user_name", "true_label", "given_label"])
        .probability
    )
    assert (
        probabilities["lenient", "multiple", "good"] > 0.9
        and probabilities["careful 0", "multiple", "multiple"] > 0.8
    )
    assert probabilities.groupby(
        ["user_name", "true_label"]
    ).sum().to_numpy() == pytest.approx(1, abs=1e-5)


def fit_reference_confusion_model(votes, n_passes):
    """Fit the model to (subject, volunteer, label) votes without Spark and return the subject and volunteer rows."""
    votes_by_subject = defaultdict(list)
    for ddid, user, given_label in votes:
        votes_by_subject[ddid].append((user, given_label))
    weights = {
        ddid: Counter(given_label for _, given_label in user_labels)
        for ddid, user_labels in votes_by_subject.items()
    }
    for _ in range(n_passes):
        user_counts, pooled_counts = defaultdict(Counter), defaultdict(
            lambda: defaultdict(lambda: 0.5)
        )
        for ddid, user, given_label in votes:
            for true_label, weight in weights[ddid].items():
                user_counts[user, true_label][given_label] += (
                    weight / weights[ddid].total()
                )
                pooled_counts[true_label][given_label] += weight / weights[ddid].total()
        priors = {
            true_label: sum(totals.values())
            for true_label, totals in pooled_counts.items()
        }
        probabilities = {
            (user, true_label, given_label): (
                label_counts[given_label] + 5 * total / priors[true_label]
            )
            / (label_counts.total() + 5)
            for (user, true_label), label_counts in user_counts.items()
            for given_label, total in pooled_counts[true_label].items()
        }
        for ddid, user_labels in votes_by_subject.items():
            log_scores = {
                true_label: np.log(
                    [
                        priors[true_label],
                        *(
                            probabilities[user, true_label, given_label]
                            for user, given_label in user_labels
                        ),
                    ]
                ).sum()
                for true_label in sorted(weights[ddid])
            }
            weights[ddid] = Counter(
                {
                    true_label: np.exp(score - max(log_scores.values()))
                    for true_label, score in log_scores.items()
                }
            )

    n_votes = Counter(user for _, user, _ in votes)
    subjects = [
        {
            "ddid": ddid,
            "true_label": true_label,
            "confidence": float(weight / label_weights.total()),
            "n_votes": len(votes_by_subject[ddid]),
        }
        for ddid, label_weights in weights.items()
        for true_label, weight in label_weights.most_common(1)
    ]
    volunteers = [
        {
            "user_name": user,
            "true_label": true_label,
            "given_label": given_label,
            "probability": float(p),
            "n_votes": n_votes[user],
        }
        for (user, true_label, given_label), p in probabilities.items()
    ]
    return subjects, volunteers


def test_confusion_model_matches_reference_implementation(spark, either_scale):
    # Synthetic votes with 20 labels of decreasing frequency, heavily skewed toward one subject and one volunteer.
    rng = np.random.default_rng(5)
    label_weights = 0.8 ** np.arange(20)
    subject_user_pairs = [
        *rng.integers(0, [300, 40], (900, 2)),
        *((0, n) for n in range(600)),
        *((n, 0) for n in range(600)),
    ]
    votes = [
        (
            str(ddid),
            str(user),
            str(rng.choice(20, p=label_weights / label_weights.sum())),
        )
        for ddid, user in subject_user_pairs
    ]
    votes_df = spark.createDataFrame(
        votes, "ddid string, user_name string, classified_as string"
    )
    model = fit_confusion_model(votes_df, max_passes=2)
    expected_subjects, expected_volunteers = fit_reference_confusion_model(
        votes, n_passes=2
    )
    assert_same_rows(collect_rows(model.subjects), expected_subjects)
    assert_same_rows(collect_rows(model.volunteers), expected_volunteers)


def test_confusion_model_does_not_reshuffle_votes_on_each_pass(
    spark, settings, monkeypatch
):
    # Synthetic votes: 100 volunteers each assign one of six labels to each of 100 subjects.
    votes = spark.range(10_000).selectExpr(
        "string(id div 100) AS ddid",
        "string(id % 100) AS user_name",
        "string(pmod(hash(id), 6)) AS classified_as",
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts, totals = [], []
    spy_on_shuffles(monkeypatch, shuffle_counts.append)
    for n_passes in (1, 2):
        fit_confusion_model(votes, max_passes=n_passes)
        totals.append(sum(shuffle_counts))
        shuffle_counts.clear()
    assert 0 < totals[1] - totals[0] < votes.count()
