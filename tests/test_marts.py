import tempfile

from pyspark.sql import functions as F

from tidemark.jobs import loading, marts
from tidemark.operators import marts as MO
from tidemark.operators import star
from tidemark.sources.landing import landing_from_tables
from tidemark.sources.marts import Marts
from tidemark.sources.store import store_over_folder
from tidemark.sources.tables import read_table


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


def test_fact_by_hash_keys_equals_fact_by_joins(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_events")
    assert _sorted(star.fact_events(raw)) == _sorted(star.fact_events_by_joins(raw))


def test_dimensions_follow_natural_keys(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_events")
    repos = {r.repo_name: r.org_name for r in star.dim_repos(raw).collect()}
    for name, org in repos.items():
        assert org == name.split("/", 1)[0]
    logins = star.dim_users(raw)
    assert logins.count() == logins.select("user_id").distinct().count()
    assert raw.where("actor_login is not null").select("actor_login").distinct().count() == logins.count()


def test_incremental_refresh_equals_full_rebuild(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = marts.incremental_fact_refresh(spark, folder)
    root = tempfile.mkdtemp(prefix="tidemark-inc-")
    store = store_over_folder(spark, root, folder)
    loading.run_window_load(store, landing_from_tables(spark, folder), "2024-01-08", "2024-01-10")
    want = star.wide_fact(store.raw()).select(*star.WIDE_FACT_COLUMNS)
    assert _sorted(got) == _sorted(want)


def test_initial_build_twice_is_stable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="tidemark-init-")
    store = store_over_folder(spark, root, folder)
    m = Marts(spark, f"{root}/marts")
    first = {r.table_name: r.row_count for r in marts.run_initial_build(store, m).collect()}
    stored = store.own_raw().count()
    second = {r.table_name: r.row_count for r in marts.run_initial_build(store, m).collect()}
    assert first == second
    assert store.own_raw().count() == stored
    assert first["fact_events"] == star.fact_events(store.raw()).count()


def test_publish_switches_all_tables_together(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = read_table(spark, folder, "raw_events")
    m = Marts(spark, tempfile.mkdtemp(prefix="tidemark-pub-"))
    v1 = MO.rebuild(m, raw.where(F.col("created_at") < "2024-01-04"))
    small = {r.table_name: r.row_count for r in m.counts().collect()}
    v2 = MO.rebuild(m, raw)
    full = {r.table_name: r.row_count for r in m.counts().collect()}
    assert v2 > v1 and all(full[t] >= small[t] for t in full) and full != small


def test_key_first_analyses_over_marts_equal_raw_analyses(spark, sf_dir):
    from tidemark.jobs import analytics
    from tidemark.plans import star_analytics

    m = Marts(spark, tempfile.mkdtemp(prefix="tidemark-keys-"))
    MO.rebuild(m, read_table(spark, sf_dir, "raw_events"))
    published = m.read_all()
    assert star_analytics.top_repos_running_total(published).collect() == analytics.top_repos_running_total(spark, sf_dir).collect()
    assert star_analytics.user_tiers(published).collect() == analytics.user_tiers(spark, sf_dir).collect()
    assert star_analytics.pr_merge_rate_top20(published).collect() == analytics.pr_merge_rate_top20(spark, sf_dir).collect()
