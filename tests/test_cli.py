from cityflow.plans import words
from cityflow.plans.__main__ import main


def test_cli_writes_text_lines(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    main(["word_count_lines", folder, f"{scratch}/wc"])
    written = sorted(r.value for r in spark.read.text(f"{scratch}/wc").collect())
    assert written == sorted(r.line for r in words.word_count_lines(spark, folder).collect())


def test_cli_writes_parquet(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    main(["user_final_means", folder, f"{scratch}/means"])
    assert spark.read.parquet(f"{scratch}/means").columns == ["user_id", "n_scores", "mean"]
