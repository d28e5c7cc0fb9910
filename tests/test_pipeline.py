from feedlens.plans.pipeline import STAGES, PipelineConfig, run_pipeline


def test_a_finished_run_is_reused_until_the_client_changes(spark, sf0001, tmp_path):
    def client():
        class Client:
            def complete(self, prompt):
                # A made-up reply.
                return '{"cluster_theme": "Soup", "topics": []}'
        return Client()

    def run(model):
        client.identity = model
        config = PipelineConfig(k=2, n_init=2, client_factory=client, reuse=dict.fromkeys(STAGES, True))
        return run_pipeline(spark, f"{sf0001}/casts.parquet", f"{sf0001}/reactions.parquet", str(tmp_path), config)

    def actions(result):
        return {r.stage: r.action for r in result["report"].collect()}

    first = run("labels-v1")
    assert actions(first) == dict.fromkeys(STAGES, "computed")
    assert {r.theme for r in first["themes"].collect()} == {"Soup"}
    again = run("labels-v1")
    assert actions(again) == dict.fromkeys(STAGES, "reused")
    assert sorted(again["assignments"].collect()) == sorted(first["assignments"].collect())
    assert actions(run("labels-v2")) == {**dict.fromkeys(STAGES, "reused"), "topics": "computed"}
