from cartwise.config import RECOMMENDED_CONF, apply_recommended_conf


def test_recommended_conf_fills_only_unset_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.fileCompressionFactor", "2.0")
    apply_recommended_conf(session)
    assert session.conf.get("spark.sql.sources.fileCompressionFactor") == "2.0"
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.sources.fileCompressionFactor":
            assert session.conf.get(key) == value
