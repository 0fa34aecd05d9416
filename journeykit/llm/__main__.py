from journeykit.llm.cli import main

main()
