from tabfit.llm.cli import main

main()
