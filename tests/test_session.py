import pytest

from retailmart.concurrency import map_concurrently
from retailmart.session import DEFAULT_SETTINGS, apply_defaults


def test_defaults_do_not_override_explicit_session_settings(spark):
    explicit_key, default_key, *_ = DEFAULT_SETTINGS
    session = spark.newSession()
    session.conf.set(explicit_key, "false")

    apply_defaults(session)

    assert session.conf.get(explicit_key) == "false"
    assert session.conf.get(default_key) == DEFAULT_SETTINGS[default_key]


def test_concurrent_actions_all_finish_before_the_first_failure_is_raised(spark):
    finished = []

    def action(number):
        if number % 2:
            raise ValueError(number)
        finished.append(number)

    with pytest.raises(ValueError, match="1"):
        map_concurrently(spark, range(5), action)
    assert sorted(finished) == [0, 2, 4]
