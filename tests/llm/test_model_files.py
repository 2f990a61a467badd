import pytest

from taktline.errors import MissingInputError
from taktline.llm import __main__ as commands
from taktline.llm.model_files import load_model, save_model
from taktline.llm.queries import read_corpus


@pytest.mark.parametrize("classifier", commands.TRAINERS)
def test_saved_model_matches_fitted_model_on_new_corpus(
    spark, small, medium, tmp_path, monkeypatch, classifier
):
    fitted_models = []
    model_path = str(tmp_path / "model.json")
    output_path = str(tmp_path / "scores")

    def save_model_spy(session, model, path):
        fitted_models.append(model)
        save_model(session, model, path)

    monkeypatch.setattr(commands, "save_model", save_model_spy)
    commands.main(["train", classifier, small, model_path])
    commands.main(["score", model_path, medium, output_path])
    expected_df = commands.SCORERS[type(fitted_models[0])](
        read_corpus(spark, medium), fitted_models[0]
    ).drop("text")
    assert sorted(spark.read.parquet(output_path).collect()) == sorted(
        expected_df.collect()
    )
    with pytest.raises(FileExistsError):
        save_model(spark, fitted_models[0], model_path)


def test_load_model_rejects_missing_file_and_unknown_format(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_model(spark, str(tmp_path / "model.json"))
    # Synthetic model file with a format version that never existed.
    (tmp_path / "model.json").write_text('{"format": 0, "kind": "QualityModel"}')
    with pytest.raises(ValueError, match="not a model"):
        load_model(spark, str(tmp_path / "model.json"))
