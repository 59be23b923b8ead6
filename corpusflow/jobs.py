"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``articles.parquet``, ``article_exports.parquet``,
``new_articles.parquet``, ``editor_reviews.parquet``) and returns the job's
result as a DataFrame. Jobs that land tables or checkpoint streams write
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow import session, tables
from corpusflow.operators import approx, classifier, contrast, evaluate, features, feeds, profile, sampling, subtopics
from corpusflow.operators import clean as cleaning
from corpusflow.plans import analysis, full_run, labelled, selection, submissions
from corpusflow.sources import csvfiles, exports, extended
from corpusflow.streaming import classify, coverage, intake

# ---------------------------------------------------------------- cleaning


def scrub_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``articles`` and land the clean corpus (the copy later jobs reuse); raw and clean counts are logged."""
    src = tables.table_path(tables_dir, "articles")
    target = session.derived_path(spark, "clean_corpus", src)
    return tables.land_clean_corpus(spark, tables_dir, target)


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw article tuple, with its smallest id and number of copies."""
    return cleaning.dedup_exact(tables.read_table(spark, tables_dir, "articles"))


def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw articles with title, summary, body and category all present."""
    return cleaning.drop_null_required(tables.read_table(spark, tables_dir, "articles"))


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw body with its tags deleted."""
    return cleaning.strip_html_column(tables.read_table(spark, tables_dir, "articles"))


def strip_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw body reduced to ASCII letters, digits and whitespace."""
    return cleaning.strip_special_chars_column(tables.read_table(spark, tables_dir, "articles"))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw body lower-cased."""
    return cleaning.lowercase_column(tables.read_table(spark, tables_dir, "articles"))


def corpus_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, distinct and clean row counts of ``articles``."""
    return cleaning.corpus_row_counts(tables.read_table(spark, tables_dir, "articles"))


def cleaning_loss_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw category value: rows lost to repeats and nulls, and bodies that clean to nothing."""
    return cleaning.cleaning_loss_by_category(tables.read_table(spark, tables_dir, "articles"))


def most_repeated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most copied raw articles."""
    return cleaning.most_repeated_articles(tables.read_table(spark, tables_dir, "articles"))


def validate_article_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine failing raw rows with their reasons; passing rows are written apart for cleaning."""
    src = tables.table_path(tables_dir, "articles")
    base = session.derived_path(spark, "validate_article_records", src)
    quarantine, _passed = cleaning.split_valid_records(spark.read.parquet(src), base)
    return quarantine


def cross_category_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean articles filed under more than one category with identical texts."""
    return cleaning.cross_category_articles(tables.clean_corpus(spark, tables_dir))


def near_duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean articles whose bodies differ only in whitespace runs."""
    return cleaning.near_duplicate_articles(tables.clean_corpus(spark, tables_dir))


def category_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category labels that differ from a valid name only by case or edge spaces, with row counts."""
    return cleaning.category_label_variants(tables.read_table(spark, tables_dir, "articles"))


def feed_quality_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intake feed: deliveries, redeliveries, missing texts, late items and mean arrival lag."""
    return feeds.feed_quality_by_feed(tables.read_table(spark, tables_dir, "new_articles"))


# ---------------------------------------------------------------- profiles


def _clean_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = tables.clean_corpus(spark, tables_dir)
    clean.createOrReplaceTempView("clean_corpus")
    return clean


def category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles and body lengths per category, published with the clean corpus as SQL views."""
    _clean_view(spark, tables_dir)
    profile.category_overview(spark.table("clean_corpus")).createOrReplaceTempView("category_overview")
    return spark.sql("SELECT * FROM category_overview")


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per category of the clean corpus, largest first."""
    return profile.count_by_category(tables.clean_corpus(spark, tables_dir))


def length_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest, shortest and mean cleaned body length per category, longest mean first."""
    return profile.length_stats_by_category(tables.clean_corpus(spark, tables_dir))


def sorted_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories of the per-category report, in ascending order, queried through its SQL view."""
    category_overview(spark, tables_dir)
    return spark.sql("SELECT category FROM category_overview ORDER BY category")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and category of the three clean rows with the smallest ids, queried through the SQL view."""
    _clean_view(spark, tables_dir)
    return spark.sql("SELECT doc_id, title, category FROM clean_corpus ORDER BY doc_id LIMIT 3")


def length_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles far shorter or longer than is usual in their category, for editors to extend or split."""
    return profile.length_outliers(tables.clean_corpus(spark, tables_dir))


def word_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per article by category."""
    return profile.word_count_stats(tables.clean_corpus(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the clean corpus and ratio to the largest."""
    return profile.category_share(tables.clean_corpus(spark, tables_dir))


def term_counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop term occurrences per category, at least two."""
    return profile.term_counts_by_category(tables.clean_corpus(spark, tables_dir))


def wordcloud_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 terms per category as a term-to-count map."""
    return profile.wordcloud_terms_by_category(tables.clean_corpus(spark, tables_dir))


def wordcloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 terms per category with rank, count and relative size."""
    return profile.wordcloud_weights(tables.clean_corpus(spark, tables_dir))


def vocabulary_size_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and once-used tokens per category."""
    return profile.vocabulary_size_by_category(tables.clean_corpus(spark, tables_dir))


def document_frequency_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles containing each non-stop term, per category."""
    return profile.document_frequency_by_term(tables.clean_corpus(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token list of every clean body."""
    return profile.tokenize_rows(tables.clean_corpus(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token list of every clean body without report stop words."""
    return profile.remove_stopwords_rows(tables.clean_corpus(spark, tables_dir))


def build_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input text of every clean row."""
    return profile.build_content(tables.clean_corpus(spark, tables_dir))


def distinctive_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 terms that set each category apart from the rest of the corpus."""
    return contrast.distinctive_terms(contrast.all_term_counts(tables.clean_corpus(spark, tables_dir)))


def category_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared terms and cosine similarity of every two categories, most alike first."""
    counts = contrast.all_term_counts(tables.clean_corpus(spark, tables_dir))
    path = session.derived_path(spark, "all_term_counts", tables.table_path(tables_dir, "articles"))
    return contrast.category_similarity(session.materialize(counts, path))


def subtopics_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtopics inside each category with their typical terms, and how clearly they are apart."""
    path = session.derived_path(spark, "subtopics", tables.table_path(tables_dir, "articles"))
    return subtopics.subtopics_by_category(tables.clean_corpus(spark, tables_dir), path)


# ---------------------------------------------------------------- samples and splits


def build_category_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw up to 40 raw articles per category (seed 42) and write them as one headed CSV."""
    src = tables.table_path(tables_dir, "articles")
    dest = session.derived_path(spark, "category_sample", src)
    return csvfiles.write_sample(spark, src, dest)


def sample_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category in the drawn sample, by category name."""
    return sampling.sample_balance(sampling.stratified_sample(tables.read_table(spark, tables_dir, "articles")))


def csv_multiline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the drawn sample as headed CSV and read it back with the multi-line CSV reader."""
    build_category_sample(spark, tables_dir)
    dest = session.derived_path(spark, "category_sample", tables.table_path(tables_dir, "articles"))
    return csvfiles.read_articles_csv(spark, f"{dest}/csv")


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean corpus as headed CSV (sorted by category, one file per task) and read it back."""
    src = tables.table_path(tables_dir, "articles")
    dest = session.derived_path(spark, "clean_corpus_csv", src)
    csvfiles.write_articles_csv(tables.clean_corpus(spark, tables_dir), dest)
    return csvfiles.read_articles_csv(spark, dest)


def clean_sample_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category drawn into the sample and left after cleaning the sample alone."""
    raw = tables.read_table(spark, tables_dir, "articles")
    sample = sampling.stratified_sample(raw)
    return sampling.clean_sample_balance(sample, cleaning.scrub(sample))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 hash split of the clean corpus."""
    return sampling.train_test_split(tables.clean_corpus(spark, tables_dir)).select("doc_id", "category", "split")


def leak_free_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split keeping identical cleaned texts on one side."""
    return sampling.leak_free_split(tables.clean_corpus(spark, tables_dir))


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows per category."""
    return sampling.split_balance(sampling.train_test_split(tables.clean_corpus(spark, tables_dir)))


def split_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with an identical cleaned text in training."""
    return sampling.split_leakage_report(sampling.train_test_split(tables.clean_corpus(spark, tables_dir)))


# ---------------------------------------------------------------- deployed classifier vs editors


def _pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.pair_counts(evaluate.verdict_pairs(tables.read_table(spark, tables_dir, "editor_reviews")))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted scores of the deployed classifier against editors' latest verdicts."""
    return evaluate.classification_metrics(_pair_counts(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled verdict-pair counts over every class pair."""
    return evaluate.confusion_matrix(_pair_counts(spark, tables_dir))


def confusion_matrix_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion heatmap table: one row per actual class, one column per category name."""
    return evaluate.confusion_matrix_labelled(_pair_counts(spark, tables_dir))


def top_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent mistakes of the deployed classifier."""
    return evaluate.top_confusions(_pair_counts(spark, tables_dir))


def per_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per class of the deployed classifier."""
    return evaluate.per_class_scores(_pair_counts(spark, tables_dir))


def review_accuracy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of the deployed classifier."""
    return evaluate.accuracy_by_day(evaluate.verdict_pairs(tables.read_table(spark, tables_dir, "editor_reviews")))


def review_verdict_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items verdicted more than once, with first and latest verdicts."""
    return evaluate.verdict_changes(tables.read_table(spark, tables_dir, "editor_reviews"))


# ---------------------------------------------------------------- classifier


def label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index and category name of every class of the fitted classifier, in index order."""
    return classifier.label_table(spark, analysis.fitted_classifier(spark, tables_dir)).orderBy("label")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of each training category, most frequent first."""
    split = analysis.split_content(tables.clean_corpus(spark, tables_dir))
    return features.index_labels(split.where("split = 'train'"))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10,000 most frequent training terms after stop-word removal (landed once, shared with the fit)."""
    return analysis.landed_vocabulary(spark, tables_dir)


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vocabulary term counts of every clean row, in long form."""
    settings = classifier.ClassifierSettings()
    docs = analysis.training_tokens(spark, tables_dir, settings)
    return features.count_vectorize(docs, analysis.landed_vocabulary(spark, tables_dir, settings))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training standard deviation of each vocabulary term's count."""
    settings = classifier.ClassifierSettings()
    docs = analysis.training_tokens(spark, tables_dir, settings).where("split = 'train'")
    vocab = analysis.landed_vocabulary(spark, tables_dir, settings)
    return features.term_deviations(features.count_vectorize(docs, vocab), vocab, docs.count())


def majority_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of always predicting the largest training category."""
    return evaluate.majority_baseline(sampling.train_test_split(tables.clean_corpus(spark, tables_dir)))


def train_evaluate_interpret(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the classifier on the training split and score it on the held-out rows."""
    return analysis.train_evaluate_interpret(spark, tables_dir)


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class intercept and coefficient norms of the fitted regression, with its iterations and loss."""
    return classifier.regression_summary(spark, analysis.fitted_classifier(spark, tables_dir))


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six fitted stages of the classifier with their input and output columns."""
    return classifier.pipeline_stages(spark, analysis.fitted_classifier(spark, tables_dir))


def predict_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with predicted category and class probabilities."""
    return analysis.predict_category(spark, tables_dir)


def prediction_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the classifier is right on held-out articles as often as its probabilities say."""
    return evaluate.prediction_reliability(analysis.predict_category(spark, tables_dir))


def misclassified_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out articles the classifier gets wrong, for error analysis."""
    return analysis.misclassified_examples(spark, tables_dir)


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's regression coefficient for each vocabulary term."""
    return classifier.coefficients(spark, analysis.fitted_classifier(spark, tables_dir))


def token_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 terms by mean absolute coefficient."""
    return classifier.token_importance(model_coefficients(spark, tables_dir))


def top_coefficients_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, the ten terms with the largest positive coefficients."""
    return classifier.top_coefficients_by_category(model_coefficients(spark, tables_dir))


def stopword_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test scores with and without stop-word removal."""
    return analysis.stopword_ablation(spark, tables_dir)


def score_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category, confidence and runner-up of every distinct submission, written to a table."""
    return analysis.score_new_articles(spark, tables_dir)


def model_vs_editor_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed versus retrained classifier against editors' verdicts."""
    return analysis.model_vs_editor_agreement(spark, tables_dir)


def tune_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each regularisation strength; the best one is fitted, saved and tested once."""
    return selection.tune_classifier(spark, tables_dir)


def audit_article_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every clean article, suggested by a classifier that saw neither it nor its copies."""
    path = session.derived_path(spark, "category_audit", tables.table_path(tables_dir, "articles"))
    return selection.audit_categories(tables.clean_corpus(spark, tables_dir), path)


def retrain_with_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether editors' labels on submissions improve the classifier; the better one is saved for later scoring."""
    return selection.retrain_with_feedback(spark, tables_dir, merge_reviewed_articles(spark, tables_dir))


def editor_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions without an editor's verdict, those the classifier is least sure about first."""
    fitted = analysis.fitted_classifier(spark, tables_dir)
    new_articles, reviews = (tables.read_table(spark, tables_dir, name) for name in ("new_articles", "editor_reviews"))
    return submissions.editor_review_queue(fitted, new_articles, reviews)


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms that decided the category of every submission, so that editors see why it was chosen."""
    fitted = analysis.fitted_classifier(spark, tables_dir)
    return submissions.explain_predictions(fitted, tables.read_table(spark, tables_dir, "new_articles"))


def trending_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms that spread most among each category's submissions since the week before."""
    labelled_items = merge_reviewed_articles(spark, tables_dir)
    return submissions.trending_terms_by_category(labelled_items, tables.read_table(spark, tables_dir, "new_articles"))


def unknown_terms_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's submitted text the classifier's vocabulary lacks."""
    return submissions.unknown_terms_by_day(
        tables.read_table(spark, tables_dir, "new_articles"), analysis.landed_vocabulary(spark, tables_dir)
    )


# ---------------------------------------------------------------- exports


def refresh_clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the clean corpus with the articles of export files not read before; return all of it."""
    articles, files = (tables.table_path(tables_dir, name) for name in ("articles", "article_exports"))
    target = session.resumable_path(spark, f"extended_corpus/{session.source_key(spark, articles)}", files)
    return extended.extend_clean_corpus(spark, spark.read.parquet(articles), spark.read.parquet(files), target)


def ingest_article_exports(spark: SparkSession, tables_dir: str, *, force: bool = False) -> DataFrame:
    """Parse every export file into the landed article table (kept as is when landed, unless forced)."""
    src = tables.table_path(tables_dir, "article_exports")
    target = session.resumable_path(spark, "landed_exports", src)
    return exports.land_exports(spark, spark.read.parquet(src), target, force=force)


def table_ingest(spark: SparkSession, tables_dir: str, *, force: bool = False) -> DataFrame:
    """Land the parsed export records as the catalog table ``landed_articles`` without their index column.

    The table is kept as it is when it already exists, unless forced.
    """
    src = tables.table_path(tables_dir, "article_exports")
    location = session.resumable_path(spark, "named_tables/landed_articles", src)
    name = "landed_articles_" + location.rstrip("/").rsplit("/", 1)[-1]
    parsed = exports.parse_exports(spark.read.parquet(src))
    return exports.land_named_table(spark, parsed, name, location, force=force, drop=("doc_id",))


def ingest_exports_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land export files not landed before, as one atomic batch per run."""
    src = tables.table_path(tables_dir, "article_exports")
    target = session.resumable_path(spark, "ingested_exports", src)
    return exports.ingest_new_exports(spark, spark.read.parquet(src), target)


def validate_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with a wrong field count or a repeated index, written to a quarantine table."""
    src = tables.table_path(tables_dir, "article_exports")
    target = session.derived_path(spark, "export_quarantine", src)
    return session.materialize(exports.validate_export_records(spark.read.parquet(src)), target)


# ---------------------------------------------------------------- approximate profiles


def approx_top_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top 50 terms per category from frequent-item sketches."""
    return approx.approx_top_terms_by_category(tables.clean_corpus(spark, tables_dir))


def approx_distinct_terms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tokens per category from HyperLogLog sketches."""
    return approx.approx_distinct_terms_by_category(tables.clean_corpus(spark, tables_dir))


def approx_length_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile body length per category."""
    return approx.approx_length_percentiles_by_category(tables.clean_corpus(spark, tables_dir))


# ---------------------------------------------------------------- labelled corpus and full run


def merge_reviewed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert editor-verdicted submissions into the labelled corpus keyed by item."""
    reviews_src = tables.table_path(tables_dir, "editor_reviews")
    path = session.resumable_path(spark, "labelled_corpus", reviews_src, tables.table_path(tables_dir, "new_articles"))
    return labelled.merge_reviews(
        spark,
        tables.read_table(spark, tables_dir, "new_articles"),
        spark.read.parquet(reviews_src),
        path,
    )


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land exports, clean, profile, extract top terms, train, evaluate and interpret in one run."""
    return full_run.full_analysis_run(spark, tables_dir)


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, name: str, *sources: str) -> tuple[str, str]:
    base = session.resumable_path(spark, f"streams/{name}", *sources)
    return f"{base}/table", f"{base}/checkpoint"


def stream_land_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the submission stream once per item with cleaned bodies and arrival lag."""
    target, checkpoint = _stream_paths(spark, "land", tables.table_path(tables_dir, "new_articles"))
    return intake.land_submissions(spark, tables_dir, target, checkpoint, pattern="new_articles.parquet")


def stream_intake_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time intake per feed, kept current by upserts."""
    target, checkpoint = _stream_paths(spark, "hourly", tables.table_path(tables_dir, "new_articles"))
    return intake.intake_counts_hourly(spark, tables_dir, target, checkpoint, pattern="new_articles.parquet")


def stream_late_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per arrival day and feed."""
    target, checkpoint = _stream_paths(spark, "late_daily", tables.table_path(tables_dir, "new_articles"))
    return intake.late_arrivals_daily(spark, tables_dir, target, checkpoint, pattern="new_articles.parquet")


def stream_approx_distinct_items_by_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct submissions per feed and event day."""
    target, checkpoint = _stream_paths(spark, "approx_distinct", tables.table_path(tables_dir, "new_articles"))
    return intake.approx_distinct_items_by_feed_day(
        spark, tables_dir, target, checkpoint, pattern="new_articles.parquet"
    )


def stream_review_coverage_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted, reviewed and settled items per feed from both streams."""
    target, checkpoint = _stream_paths(
        spark, "coverage", tables.table_path(tables_dir, "new_articles"), tables.table_path(tables_dir, "editor_reviews")
    )
    return coverage.review_coverage_by_feed(
        spark, tables_dir, tables_dir, target, checkpoint,
        submissions_pattern="new_articles.parquet", reviews_pattern="editor_reviews.parquet",
    )


def stream_classify_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify submissions as they arrive with the saved classifier."""
    fitted = analysis.fitted_classifier(spark, tables_dir)
    # Keyed by the saved model too, so a refitted model starts its own prediction table.
    saved = analysis.model_path(spark, tables_dir)
    target, checkpoint = _stream_paths(spark, "classify", tables.table_path(tables_dir, "new_articles"), saved)
    return classify.classify_submissions(
        spark, tables_dir, saved, fitted.labels, target, checkpoint, pattern="new_articles.parquet"
    )
