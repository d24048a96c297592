"""Stored model replies: each text is asked for once, also after a stop."""

from __future__ import annotations

import os
import time

import pytest

from admitlake.plans.replies import ask_for_missing, stored_replies, update_model_replies
from admitlake.schemas import MODEL_REPLIES


def recording_model(folder, fails_on=None):
    """A model that notes each text it is asked for as a file in ``folder``."""

    def factory():
        def model(messages, temperature, max_tokens):
            text = messages[-1]["content"]
            if fails_on is not None and fails_on in text:
                time.sleep(4)
                raise RuntimeError("the model was stopped")
            with open(os.path.join(folder, f"{time.time_ns()}"), "w") as f:
                f.write(text)
            return None if "silent" in text else f"answer to {text}"

        return model

    return factory


def asked(folder):
    return sorted(open(os.path.join(folder, f)).read() for f in os.listdir(folder))


def test_stopped_run_goes_on_with_unanswered_texts(spark, scratch):
    path, first, second = (f"{scratch}/{n}" for n in ("replies", "first", "second"))
    os.mkdir(first), os.mkdir(second)
    texts = spark.createDataFrame([(f"text {i % 12}",) for i in range(30)] + [("stop here",), (None,)], "program_text string")
    with pytest.raises(Exception, match="the model was stopped"):
        ask_for_missing(spark, texts, path, recording_model(first, "stop here"), texts_per_task=1)
    kept = {r["program_text"] for r in stored_replies(spark, path).collect()}
    assert kept and "stop here" not in kept
    ask_for_missing(spark, texts, path, recording_model(second), texts_per_task=1)
    assert not any(f'"{text}"' in question for text in kept for question in asked(second))
    stored = stored_replies(spark, path).collect()
    assert sorted(r["program_text"] for r in stored) == sorted([*(f"text {i}" for i in range(12)), "stop here", ""])
    assert len({r["reply_id"] for r in stored}) == len(stored)


def test_only_texts_without_an_answer_are_asked_for(spark, scratch):
    path, log = f"{scratch}/replies", f"{scratch}/log"
    os.mkdir(log)
    spark.sql("""select * from values (1L, 'known', 'm', timestamp'2026-01-01', 'old'), (2L, 'known', 'm', timestamp'2026-02-01', 'new'),
                 (3L, 'empty', 'm', timestamp'2026-01-01', null)""").toDF(*MODEL_REPLIES.names).write.parquet(path)
    texts = spark.createDataFrame([("known",), ("known",), ("empty",), ("Known",), ("silent",)], "program_text string")
    got = {r["program_text"]: tuple(r)[1:] for r in update_model_replies(spark, texts, path, recording_model(log)).collect()}
    assert got["known"] == (2, False, "new") and got["silent"] == (1, True, None)
    assert got["empty"][:2] == got["Known"][:2] == (1, True) and got["Known"][2].startswith("answer")
    assert len(asked(log)) == 3
    again = {r["program_text"]: r["asked"] for r in update_model_replies(spark, texts, path, recording_model(log)).collect()}
    assert again == {"known": False, "empty": False, "Known": False, "silent": True}
